-- The five employees with the highest revenue.
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, total FROM invoice),
per_rep AS (
  SELECT s.support_rep_id, count(*) AS n, sum(i.total) AS rev
  FROM inv i JOIN shopper s ON s.customer_id = i.customer_id
  GROUP BY s.support_rep_id
)
SELECT CAST(row_number() OVER (ORDER BY r.rev DESC NULLS LAST, e.employee_id) AS INTEGER) AS rank,
       e.employee_id, CAST(r.rev AS DECIMAL(20,2)) AS total_revenue, coalesce(r.n, 0) AS total_invoices
FROM employee e LEFT JOIN per_rep r ON r.support_rep_id = e.employee_id
ORDER BY r.rev DESC NULLS LAST, e.employee_id LIMIT 5
