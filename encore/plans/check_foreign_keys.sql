-- References matching no row of the referenced table.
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
SELECT 'fact_sales' AS table_name, 'invoice_line_key' AS column_name, 'dim_sales_info' AS ref_table, 'invoice_line_key' AS ref_column, count(*) FILTER (WHERE c.invoice_line_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_info p WHERE p.invoice_line_key = c.invoice_line_key)) AS violations, count(*) FILTER (WHERE c.invoice_line_key IS NULL) AS null_rows FROM fact c
UNION ALL
SELECT 'fact_sales' AS table_name, 'track_key' AS column_name, 'dim_product_music' AS ref_table, 'track_key' AS ref_column, count(*) FILTER (WHERE c.track_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.track_key = c.track_key)) AS violations, count(*) FILTER (WHERE c.track_key IS NULL) AS null_rows FROM fact c
UNION ALL
SELECT 'fact_sales' AS table_name, 'employee_key' AS column_name, 'dim_employee' AS ref_table, 'employee_key' AS ref_column, count(*) FILTER (WHERE c.employee_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_employee p WHERE p.employee_key = c.employee_key)) AS violations, count(*) FILTER (WHERE c.employee_key IS NULL) AS null_rows FROM fact c
UNION ALL
SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, 'dim_customer' AS ref_table, 'customer_key' AS ref_column, count(*) FILTER (WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key)) AS violations, count(*) FILTER (WHERE c.customer_key IS NULL) AS null_rows FROM fact c
UNION ALL
SELECT 'fact_sales' AS table_name, 'date_key' AS column_name, 'dim_date' AS ref_table, 'date_key' AS ref_column, count(*) FILTER (WHERE c.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_key = c.date_key)) AS violations, count(*) FILTER (WHERE c.date_key IS NULL) AS null_rows FROM fact c
UNION ALL
SELECT 'invoice' AS table_name, 'customer_id' AS column_name, 'shopper' AS ref_table, 'customer_id' AS ref_column, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper p WHERE p.customer_id = c.customer_id)) AS violations, count(*) FILTER (WHERE c.customer_id IS NULL) AS null_rows FROM invoice c
UNION ALL
SELECT 'invoice_line' AS table_name, 'invoice_id' AS column_name, 'invoice' AS ref_table, 'invoice_id' AS ref_column, count(*) FILTER (WHERE c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = c.invoice_id)) AS violations, count(*) FILTER (WHERE c.invoice_id IS NULL) AS null_rows FROM invoice_line c
UNION ALL
SELECT 'invoice_line' AS table_name, 'track_id' AS column_name, 'track' AS ref_table, 'track_id' AS ref_column, count(*) FILTER (WHERE c.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track p WHERE p.track_id = c.track_id)) AS violations, count(*) FILTER (WHERE c.track_id IS NULL) AS null_rows FROM invoice_line c
UNION ALL
SELECT 'track' AS table_name, 'album_id' AS column_name, 'album' AS ref_table, 'album_id' AS ref_column, count(*) FILTER (WHERE c.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album p WHERE p.album_id = c.album_id)) AS violations, count(*) FILTER (WHERE c.album_id IS NULL) AS null_rows FROM track c
UNION ALL
SELECT 'track' AS table_name, 'genre_id' AS column_name, 'genre' AS ref_table, 'genre_id' AS ref_column, count(*) FILTER (WHERE c.genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genre p WHERE p.genre_id = c.genre_id)) AS violations, count(*) FILTER (WHERE c.genre_id IS NULL) AS null_rows FROM track c
UNION ALL
SELECT 'track' AS table_name, 'media_type_id' AS column_name, 'media_type' AS ref_table, 'media_type_id' AS ref_column, count(*) FILTER (WHERE c.media_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM media_type p WHERE p.media_type_id = c.media_type_id)) AS violations, count(*) FILTER (WHERE c.media_type_id IS NULL) AS null_rows FROM track c
UNION ALL
SELECT 'album' AS table_name, 'artist_id' AS column_name, 'artist' AS ref_table, 'artist_id' AS ref_column, count(*) FILTER (WHERE c.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist p WHERE p.artist_id = c.artist_id)) AS violations, count(*) FILTER (WHERE c.artist_id IS NULL) AS null_rows FROM album c
UNION ALL
SELECT 'shopper' AS table_name, 'support_rep_id' AS column_name, 'employee' AS ref_table, 'employee_id' AS ref_column, count(*) FILTER (WHERE c.support_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.support_rep_id)) AS violations, count(*) FILTER (WHERE c.support_rep_id IS NULL) AS null_rows FROM shopper c
UNION ALL
SELECT 'employee' AS table_name, 'reports_to' AS column_name, 'employee' AS ref_table, 'employee_id' AS ref_column, count(*) FILTER (WHERE c.reports_to IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.reports_to)) AS violations, count(*) FILTER (WHERE c.reports_to IS NULL) AS null_rows FROM employee c
UNION ALL
SELECT 'playlist_track' AS table_name, 'playlist_id' AS column_name, 'playlist' AS ref_table, 'playlist_id' AS ref_column, count(*) FILTER (WHERE c.playlist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM playlist p WHERE p.playlist_id = c.playlist_id)) AS violations, count(*) FILTER (WHERE c.playlist_id IS NULL) AS null_rows FROM playlist_track c
UNION ALL
SELECT 'playlist_track' AS table_name, 'track_id' AS column_name, 'track' AS ref_table, 'track_id' AS ref_column, count(*) FILTER (WHERE c.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track p WHERE p.track_id = c.track_id)) AS violations, count(*) FILTER (WHERE c.track_id IS NULL) AS null_rows FROM playlist_track c
