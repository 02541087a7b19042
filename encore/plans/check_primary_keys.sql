-- Repeated keys in the dimensions and repeated natural ids in the sources.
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
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(DATE '2005-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
fact AS (
  SELECT si.invoice_line_key, p.track_key, e.employee_key, c.customer_key,
         CAST(strftime(CAST(r.invoice_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key
  FROM lines l
  JOIN repaired r ON r.invoice_id = l.invoice_id
  JOIN dim_sales_info si ON si.invoice_line_id = l.invoice_line_id
  JOIN dim_customer c ON c.customer_id = r.customer_id
  JOIN dim_employee e ON e.employee_id = c.support_rep_id
  JOIN dim_product p ON p.track_id = l.track_id
  WHERE CAST(r.invoice_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2030-12-31'
)
SELECT 'dim_employee' AS table_name, 'employee_key' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT employee_key, count(*) AS n FROM dim_employee GROUP BY employee_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT employee_id, count(*) AS n FROM dim_employee GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT customer_key, count(*) AS n FROM dim_customer GROUP BY customer_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'invoice_line_key' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT invoice_line_key, count(*) AS n FROM dim_sales_info GROUP BY invoice_line_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'invoice_line_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT invoice_line_id, count(*) AS n FROM dim_sales_info GROUP BY invoice_line_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT date_key, count(*) AS n FROM dim_date GROUP BY date_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_key' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT track_key, count(*) AS n FROM dim_product GROUP BY track_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT track_id, count(*) AS n FROM dim_product GROUP BY track_id HAVING count(*) > 1)
UNION ALL
SELECT 'employee' AS table_name, 'employee_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT employee_id, count(*) AS n FROM employee GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT 'shopper' AS table_name, 'customer_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT customer_id, count(*) AS n FROM shopper GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'invoice' AS table_name, 'invoice_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT invoice_id, count(*) AS n FROM invoice GROUP BY invoice_id HAVING count(*) > 1)
UNION ALL
SELECT 'invoice_line' AS table_name, 'invoice_line_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT invoice_line_id, count(*) AS n FROM invoice_line GROUP BY invoice_line_id HAVING count(*) > 1)
UNION ALL
SELECT 'track' AS table_name, 'track_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT track_id, count(*) AS n FROM track GROUP BY track_id HAVING count(*) > 1)
UNION ALL
SELECT 'album' AS table_name, 'album_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT album_id, count(*) AS n FROM album GROUP BY album_id HAVING count(*) > 1)
UNION ALL
SELECT 'artist' AS table_name, 'artist_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT artist_id, count(*) AS n FROM artist GROUP BY artist_id HAVING count(*) > 1)
UNION ALL
SELECT 'genre' AS table_name, 'genre_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT genre_id, count(*) AS n FROM genre GROUP BY genre_id HAVING count(*) > 1)
UNION ALL
SELECT 'media_type' AS table_name, 'media_type_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT media_type_id, count(*) AS n FROM media_type GROUP BY media_type_id HAVING count(*) > 1)
UNION ALL
SELECT 'playlist' AS table_name, 'playlist_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT playlist_id, count(*) AS n FROM playlist GROUP BY playlist_id HAVING count(*) > 1)
UNION ALL
SELECT 'playlist_track' AS table_name, 'playlist_id,track_id' AS column_name, count(*) AS violations, coalesce(sum(n - 1), 0) AS repeated_rows FROM (SELECT playlist_id, track_id, count(*) AS n FROM playlist_track GROUP BY playlist_id, track_id HAVING count(*) > 1)
