-- The line-grain sales fact with surrogate keys.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
sums AS (SELECT invoice_id, sum(unit_price * quantity) AS line_total FROM lines GROUP BY invoice_id),
repaired AS (
  SELECT i.*, CASE WHEN s.invoice_id IS NOT NULL THEN CAST(s.line_total AS DECIMAL(10,2)) ELSE i.total END AS fixed_total
  FROM inv i LEFT JOIN sums s ON s.invoice_id = i.invoice_id
),
dim_employee AS (SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id FROM employee),
dim_customer AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, support_rep_id FROM shopper),
dim_product AS (
  SELECT row_number() OVER (ORDER BY t.track_id) AS track_key, t.track_id
  FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN media_type m ON m.media_type_id = t.media_type_id
  JOIN genre g ON g.genre_id = t.genre_id
),
dim_sales_info AS (
  SELECT row_number() OVER (ORDER BY l.invoice_line_id) AS invoice_line_key, l.invoice_line_id
  FROM lines l JOIN inv i ON i.invoice_id = l.invoice_id
)
SELECT si.invoice_line_key, l.invoice_id, p.track_key, e.employee_key, c.customer_key,
       CAST(strftime(CAST(r.invoice_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(r.invoice_date AS DATE) AS invoice_date, CAST(l.quantity AS SMALLINT) AS quantity,
       CAST(l.unit_price AS DOUBLE) AS price, CAST(r.fixed_total AS DOUBLE) AS total,
       CAST(l.unit_price * l.quantity AS DOUBLE) AS extended_price_amount, 0.0 AS discount_amount
FROM lines l
JOIN repaired r ON r.invoice_id = l.invoice_id
JOIN dim_sales_info si ON si.invoice_line_id = l.invoice_line_id
JOIN dim_customer c ON c.customer_id = r.customer_id
JOIN dim_employee e ON e.employee_id = c.support_rep_id
JOIN dim_product p ON p.track_id = l.track_id
WHERE CAST(r.invoice_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2030-12-31'
