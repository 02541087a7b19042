-- Days between consecutive invoices per customer.
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, CAST(invoice_date AS DATE) AS day FROM invoice),
gaps AS (
  SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day, invoice_id) AS gap
  FROM inv
)
SELECT customer_id, count(*) AS invoices,
       CASE WHEN count(*) >= 2 THEN avg(gap) END AS mean_gap_days,
       CAST(CASE WHEN count(*) >= 2 THEN max(gap) END AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id
