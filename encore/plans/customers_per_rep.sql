-- Shoppers, buying shoppers and their invoices per employee.
WITH per_customer AS (
  SELECT customer_id, count(DISTINCT invoice_id) AS n FROM invoice GROUP BY customer_id
)
SELECT e.employee_id, count(s.customer_id) AS shoppers, count(p.customer_id) AS buying_shoppers,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS invoices
FROM employee e
LEFT JOIN shopper s ON s.support_rep_id = e.employee_id
LEFT JOIN per_customer p ON p.customer_id = s.customer_id
GROUP BY e.employee_id
