-- Line revenue credited to each support employee per invoice year.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line)
SELECT s.support_rep_id AS employee_id, CAST(year(i.invoice_date) AS INTEGER) AS year,
       count(DISTINCT i.invoice_id) AS invoices, sum(l.quantity) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM lines l
JOIN inv i ON i.invoice_id = l.invoice_id
JOIN shopper s ON s.customer_id = i.customer_id
JOIN employee e ON e.employee_id = s.support_rep_id
GROUP BY s.support_rep_id, year(i.invoice_date)
