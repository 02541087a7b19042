-- Invoices whose stored total differs from their lines.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
sums AS (
  SELECT invoice_id, sum(unit_price * quantity) AS line_total, count(*) AS line_count
  FROM lines GROUP BY invoice_id
)
SELECT i.invoice_id, i.total AS stored_total, CAST(s.line_total AS DECIMAL(20,2)) AS line_total,
       CAST(i.total - s.line_total AS DECIMAL(20,2)) AS difference, s.line_count
FROM inv i JOIN sums s ON s.invoice_id = i.invoice_id
WHERE s.line_total IS NULL OR s.line_total <> i.total
