-- Per customer with sales: invoices, units, revenue and span.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
served AS (
  SELECT s.customer_id, s.support_rep_id AS employee_id
  FROM shopper s JOIN employee e ON e.employee_id = s.support_rep_id
),
prod AS (
  SELECT t.track_id, t.name AS track_name, ar.artist_id, ar.name AS artist_name,
         m.name AS media_type_name, g.name AS genre_name
  FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN media_type m ON m.media_type_id = t.media_type_id
  JOIN genre g ON g.genre_id = t.genre_id
),
sales AS (
  SELECT l.invoice_line_id, l.invoice_id, i.customer_id, s.employee_id,
         CAST(i.invoice_date AS DATE) AS day, l.quantity, l.unit_price,
         l.unit_price * l.quantity AS amount,
         upper(regexp_replace(coalesce(i.billing_country, 'N/A'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS country,
         p.track_id, p.track_name, p.artist_id, p.artist_name, p.media_type_name, p.genre_name
  FROM lines l
  JOIN inv i ON i.invoice_id = l.invoice_id
  JOIN served s ON s.customer_id = i.customer_id
  JOIN prod p ON p.track_id = l.track_id
  WHERE CAST(i.invoice_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2030-12-31'
)
SELECT customer_id, count(DISTINCT invoice_id) AS invoices, sum(quantity) AS units,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, min(day) AS first_date, max(day) AS last_date,
       CAST(max(day) - min(day) AS INTEGER) AS active_days
FROM sales GROUP BY customer_id
