-- Row counts of the eleven staged tables.
SELECT 'employee' AS table_name, count(*) AS row_count FROM employee
UNION ALL
SELECT 'shopper' AS table_name, count(*) AS row_count FROM shopper
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS row_count FROM invoice
UNION ALL
SELECT 'invoice_line' AS table_name, count(*) AS row_count FROM invoice_line
UNION ALL
SELECT 'track' AS table_name, count(*) AS row_count FROM track
UNION ALL
SELECT 'album' AS table_name, count(*) AS row_count FROM album
UNION ALL
SELECT 'artist' AS table_name, count(*) AS row_count FROM artist
UNION ALL
SELECT 'genre' AS table_name, count(*) AS row_count FROM genre
UNION ALL
SELECT 'media_type' AS table_name, count(*) AS row_count FROM media_type
UNION ALL
SELECT 'playlist' AS table_name, count(*) AS row_count FROM playlist
UNION ALL
SELECT 'playlist_track' AS table_name, count(*) AS row_count FROM playlist_track
