-- NULLs, over-long strings and out-of-range quantities in the six warehouse tables.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
sums AS (SELECT invoice_id, sum(unit_price * quantity) AS line_total FROM lines GROUP BY invoice_id),
repaired AS (
  SELECT i.*, CASE WHEN s.invoice_id IS NOT NULL THEN CAST(s.line_total AS DECIMAL(10,2)) ELSE i.total END AS fixed_total
  FROM inv i LEFT JOIN sums s ON s.invoice_id = i.invoice_id
),
k_employee AS (SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id FROM employee),
k_customer AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, support_rep_id FROM shopper),
k_product AS (
  SELECT row_number() OVER (ORDER BY t.track_id) AS track_key, t.track_id
  FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN media_type m ON m.media_type_id = t.media_type_id
  JOIN genre g ON g.genre_id = t.genre_id
),
k_sales_info AS (
  SELECT row_number() OVER (ORDER BY l.invoice_line_id) AS invoice_line_key, l.invoice_line_id
  FROM lines l JOIN inv i ON i.invoice_id = l.invoice_id
),
dim_employee AS (SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id,
       last_name AS employee_last_name, first_name AS employee_first_name, title AS employee_title,
       coalesce(CAST(reports_to AS VARCHAR), '0') AS employee_reports_to,
       coalesce(address, 'N/A') AS employee_address, coalesce(city, 'N/A') AS employee_city,
       coalesce(state, 'N/A') AS employee_state, coalesce(country, 'N/A') AS employee_country,
       coalesce(postal_code, 'N/A') AS employee_postal_code, coalesce(phone, 'N/A') AS employee_phone,
       coalesce(fax, 'N/A') AS employee_fax, coalesce(email, 'N/A') AS employee_email,
       birth_date AS employee_birth_date, hire_date AS employee_hire_date
FROM employee),
dim_customer AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       first_name AS customer_first_name, last_name AS customer_last_name,
       coalesce(company, 'N/A') AS customer_company, coalesce(address, 'N/A') AS customer_address,
       coalesce(city, 'N/A') AS customer_city, coalesce(state, 'N/A') AS customer_state,
       coalesce(country, 'N/A') AS customer_country, coalesce(postal_code, 'N/A') AS customer_postal_code,
       coalesce(phone, 'N/A') AS customer_phone, coalesce(fax, 'N/A') AS customer_fax,
       coalesce(email, 'N/A') AS customer_email, support_rep_id AS customer_support_rep_id
FROM shopper),
dim_product_music AS (SELECT row_number() OVER (ORDER BY t.track_id) AS track_key, t.track_id, t.name AS track_name,
       coalesce(t.composer, 'N/A') AS track_composer, t.milliseconds AS track_milliseconds,
       t.bytes AS track_bytes, CAST(t.unit_price AS DOUBLE) AS track_unit_price,
       t.album_id, al.title AS album_title, al.artist_id, ar.name AS artist_name,
       t.media_type_id, m.name AS media_type_name, t.genre_id, g.name AS genre_name
FROM track t
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
JOIN media_type m ON m.media_type_id = t.media_type_id
JOIN genre g ON g.genre_id = t.genre_id),
dim_sales_info AS (SELECT row_number() OVER (ORDER BY l.invoice_line_id) AS invoice_line_key, l.invoice_line_id, l.invoice_id,
       coalesce(i.billing_address, 'N/A') AS billing_address, coalesce(i.billing_state, 'N/A') AS billing_state,
       coalesce(i.billing_city, 'N/A') AS billing_city, coalesce(i.billing_country, 'N/A') AS billing_country,
       coalesce(i.billing_postal_code, 'N/A') AS billing_postal_code
FROM lines l JOIN inv i ON i.invoice_id = l.invoice_id),
dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name,
         CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name
  FROM range(DATE '2005-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
fact_sales AS (SELECT si.invoice_line_key, l.invoice_id, p.track_key, e.employee_key, c.customer_key,
       CAST(strftime(CAST(r.invoice_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(r.invoice_date AS DATE) AS invoice_date, CAST(l.quantity AS SMALLINT) AS quantity,
       CAST(l.unit_price AS DOUBLE) AS price, CAST(r.fixed_total AS DOUBLE) AS total,
       CAST(l.unit_price * l.quantity AS DOUBLE) AS extended_price_amount, 0.0 AS discount_amount
FROM lines l
JOIN repaired r ON r.invoice_id = l.invoice_id
JOIN k_sales_info si ON si.invoice_line_id = l.invoice_line_id
JOIN k_customer c ON c.customer_id = r.customer_id
JOIN k_employee e ON e.employee_id = c.support_rep_id
JOIN k_product p ON p.track_id = l.track_id
WHERE CAST(r.invoice_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2030-12-31')
SELECT 'dim_employee' AS table_name, 'employee_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_key IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_id IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_last_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_last_name IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_last_name', 'max_length', count(*) FILTER (WHERE length(employee_last_name) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_first_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_first_name IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_first_name', 'max_length', count(*) FILTER (WHERE length(employee_first_name) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_title' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_title IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_title', 'max_length', count(*) FILTER (WHERE length(employee_title) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_reports_to' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_reports_to IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_reports_to', 'max_length', count(*) FILTER (WHERE length(employee_reports_to) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_address IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_address', 'max_length', count(*) FILTER (WHERE length(employee_address) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_city' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_city IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_city', 'max_length', count(*) FILTER (WHERE length(employee_city) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_state IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_state', 'max_length', count(*) FILTER (WHERE length(employee_state) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_country IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_country', 'max_length', count(*) FILTER (WHERE length(employee_country) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_postal_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_postal_code IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_postal_code', 'max_length', count(*) FILTER (WHERE length(employee_postal_code) > 30) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_phone' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_phone IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_phone', 'max_length', count(*) FILTER (WHERE length(employee_phone) > 30) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_fax' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_fax IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_fax', 'max_length', count(*) FILTER (WHERE length(employee_fax) > 30) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_email IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee', 'employee_email', 'max_length', count(*) FILTER (WHERE length(employee_email) > 50) FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_birth_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_birth_date IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_hire_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_hire_date IS NULL) AS violations FROM dim_employee
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_first_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_first_name IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_first_name', 'max_length', count(*) FILTER (WHERE length(customer_first_name) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_last_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_last_name IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_last_name', 'max_length', count(*) FILTER (WHERE length(customer_last_name) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_company' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_company IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_company', 'max_length', count(*) FILTER (WHERE length(customer_company) > 150) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_address IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_address', 'max_length', count(*) FILTER (WHERE length(customer_address) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_city' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_city IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_city', 'max_length', count(*) FILTER (WHERE length(customer_city) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_state IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_state', 'max_length', count(*) FILTER (WHERE length(customer_state) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_country IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_country', 'max_length', count(*) FILTER (WHERE length(customer_country) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_postal_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_postal_code IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_postal_code', 'max_length', count(*) FILTER (WHERE length(customer_postal_code) > 30) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_phone' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_phone IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_phone', 'max_length', count(*) FILTER (WHERE length(customer_phone) > 30) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_fax' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_fax IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_fax', 'max_length', count(*) FILTER (WHERE length(customer_fax) > 30) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_email IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'customer_email', 'max_length', count(*) FILTER (WHERE length(customer_email) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_support_rep_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_support_rep_id IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'invoice_line_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_line_key IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'invoice_line_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_line_id IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'invoice_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'billing_address' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE billing_address IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info', 'billing_address', 'max_length', count(*) FILTER (WHERE length(billing_address) > 50) FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'billing_state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE billing_state IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info', 'billing_state', 'max_length', count(*) FILTER (WHERE length(billing_state) > 50) FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'billing_city' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE billing_city IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info', 'billing_city', 'max_length', count(*) FILTER (WHERE length(billing_city) > 50) FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'billing_country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE billing_country IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info', 'billing_country', 'max_length', count(*) FILTER (WHERE length(billing_country) > 50) FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info' AS table_name, 'billing_postal_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE billing_postal_code IS NULL) AS violations FROM dim_sales_info
UNION ALL
SELECT 'dim_sales_info', 'billing_postal_code', 'max_length', count(*) FILTER (WHERE length(billing_postal_code) > 30) FROM dim_sales_info
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quarter IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_name IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date', 'month_name', 'max_length', count(*) FILTER (WHERE length(month_name) > 20) FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'week' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE week IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_name IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date', 'day_name', 'max_length', count(*) FILTER (WHERE length(day_name) > 20) FROM dim_date
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_key IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_id IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_name IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'track_name', 'max_length', count(*) FILTER (WHERE length(track_name) > 150) FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_composer' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_composer IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'track_composer', 'max_length', count(*) FILTER (WHERE length(track_composer) > 200) FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_milliseconds' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_milliseconds IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_bytes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_bytes IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'track_unit_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_unit_price IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'album_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE album_id IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'album_title' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE album_title IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'album_title', 'max_length', count(*) FILTER (WHERE length(album_title) > 150) FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'artist_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'artist_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE artist_name IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'artist_name', 'max_length', count(*) FILTER (WHERE length(artist_name) > 150) FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'media_type_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE media_type_id IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'media_type_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE media_type_name IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'media_type_name', 'max_length', count(*) FILTER (WHERE length(media_type_name) > 60) FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'genre_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE genre_id IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music' AS table_name, 'genre_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE genre_name IS NULL) AS violations FROM dim_product_music
UNION ALL
SELECT 'dim_product_music', 'genre_name', 'max_length', count(*) FILTER (WHERE length(genre_name) > 60) FROM dim_product_music
UNION ALL
SELECT 'fact_sales' AS table_name, 'invoice_line_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_line_key IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'invoice_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'track_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE track_key IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'employee_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_key IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'invoice_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_date IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'total' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'extended_price_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE extended_price_amount IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'discount_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE discount_amount IS NULL) AS violations FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'quantity', 'range', count(*) FILTER (WHERE quantity < -32768 OR quantity > 32767) FROM fact_sales
