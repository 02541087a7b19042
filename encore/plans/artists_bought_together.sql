WITH held AS (
    SELECT DISTINCT l.invoice_id, al.artist_id
    FROM (SELECT DISTINCT * FROM invoice_line) l
    JOIN (SELECT DISTINCT * FROM invoice) i ON i.invoice_id = l.invoice_id
    JOIN shopper s ON s.customer_id = i.customer_id
    JOIN employee e ON e.employee_id = s.support_rep_id
    JOIN track t ON t.track_id = l.track_id
    JOIN album al ON al.album_id = t.album_id
    JOIN artist ar ON ar.artist_id = al.artist_id
    JOIN media_type m ON m.media_type_id = t.media_type_id
    JOIN genre g ON g.genre_id = t.genre_id
    WHERE CAST(i.invoice_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2030-12-31'
), each_artist AS (
    SELECT artist_id, count(*) AS n FROM held GROUP BY artist_id
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS invoices_both,
       any_value(ea.n) AS invoices_a, any_value(eb.n) AS invoices_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM held)
           / any_value(ea.n) / any_value(eb.n) AS lift
FROM held a
JOIN held b ON a.invoice_id = b.invoice_id AND a.artist_id < b.artist_id
JOIN each_artist ea ON ea.artist_id = a.artist_id
JOIN each_artist eb ON eb.artist_id = b.artist_id
GROUP BY a.artist_id, b.artist_id
