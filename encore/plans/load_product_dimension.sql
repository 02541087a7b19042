-- The flattened product dimension.
SELECT row_number() OVER (ORDER BY t.track_id) AS track_key, t.track_id, t.name AS track_name,
       coalesce(t.composer, 'N/A') AS track_composer, t.milliseconds AS track_milliseconds,
       t.bytes AS track_bytes, CAST(t.unit_price AS DOUBLE) AS track_unit_price,
       t.album_id, al.title AS album_title, al.artist_id, ar.name AS artist_name,
       t.media_type_id, m.name AS media_type_name, t.genre_id, g.name AS genre_name
FROM track t
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
JOIN media_type m ON m.media_type_id = t.media_type_id
JOIN genre g ON g.genre_id = t.genre_id
