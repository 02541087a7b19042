-- The line-grain sales-info dimension.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line)
SELECT row_number() OVER (ORDER BY l.invoice_line_id) AS invoice_line_key, l.invoice_line_id, l.invoice_id,
       coalesce(i.billing_address, 'N/A') AS billing_address, coalesce(i.billing_state, 'N/A') AS billing_state,
       coalesce(i.billing_city, 'N/A') AS billing_city, coalesce(i.billing_country, 'N/A') AS billing_country,
       coalesce(i.billing_postal_code, 'N/A') AS billing_postal_code
FROM lines l JOIN inv i ON i.invoice_id = l.invoice_id
