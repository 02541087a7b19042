-- Tracks on no invoice line.
SELECT t.track_id, t.name, t.album_id, t.genre_id
FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id)
