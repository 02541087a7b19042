-- Rows, distinct rows and repeats per source table.
SELECT 'employee' AS table_name, (SELECT count(*) FROM employee) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee)) AS distinct_rows, (SELECT count(*) FROM employee) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee)) AS repeated_rows
UNION ALL
SELECT 'sex_list' AS table_name, (SELECT count(*) FROM sex_list) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sex_list)) AS distinct_rows, (SELECT count(*) FROM sex_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sex_list)) AS repeated_rows
UNION ALL
SELECT 'shopper' AS table_name, (SELECT count(*) FROM shopper) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper)) AS distinct_rows, (SELECT count(*) FROM shopper) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper)) AS repeated_rows
UNION ALL
SELECT 'invoice' AS table_name, (SELECT count(*) FROM invoice) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice)) AS distinct_rows, (SELECT count(*) FROM invoice) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice)) AS repeated_rows
UNION ALL
SELECT 'invoice_line' AS table_name, (SELECT count(*) FROM invoice_line) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_line)) AS distinct_rows, (SELECT count(*) FROM invoice_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_line)) AS repeated_rows
UNION ALL
SELECT 'track' AS table_name, (SELECT count(*) FROM track) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM track)) AS distinct_rows, (SELECT count(*) FROM track) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track)) AS repeated_rows
UNION ALL
SELECT 'album' AS table_name, (SELECT count(*) FROM album) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM album)) AS distinct_rows, (SELECT count(*) FROM album) - (SELECT count(*) FROM (SELECT DISTINCT * FROM album)) AS repeated_rows
UNION ALL
SELECT 'artist' AS table_name, (SELECT count(*) FROM artist) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM artist)) AS distinct_rows, (SELECT count(*) FROM artist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM artist)) AS repeated_rows
UNION ALL
SELECT 'genre' AS table_name, (SELECT count(*) FROM genre) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM genre)) AS distinct_rows, (SELECT count(*) FROM genre) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genre)) AS repeated_rows
UNION ALL
SELECT 'media_type' AS table_name, (SELECT count(*) FROM media_type) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM media_type)) AS distinct_rows, (SELECT count(*) FROM media_type) - (SELECT count(*) FROM (SELECT DISTINCT * FROM media_type)) AS repeated_rows
UNION ALL
SELECT 'playlist' AS table_name, (SELECT count(*) FROM playlist) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist)) AS distinct_rows, (SELECT count(*) FROM playlist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist)) AS repeated_rows
UNION ALL
SELECT 'playlist_track' AS table_name, (SELECT count(*) FROM playlist_track) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist_track)) AS distinct_rows, (SELECT count(*) FROM playlist_track) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist_track)) AS repeated_rows
