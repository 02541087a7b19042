-- Invoice totals recomputed from their lines.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
sums AS (SELECT invoice_id, sum(unit_price * quantity) AS line_total FROM lines GROUP BY invoice_id)
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.billing_address, i.billing_city, i.billing_state,
       i.billing_country, i.billing_postal_code,
       CASE WHEN s.invoice_id IS NOT NULL THEN CAST(s.line_total AS DECIMAL(10,2)) ELSE i.total END AS total
FROM inv i LEFT JOIN sums s ON s.invoice_id = i.invoice_id
