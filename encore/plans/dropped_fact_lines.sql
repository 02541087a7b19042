-- Lines the fact load drops, by the first failing join.
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (SELECT DISTINCT * FROM invoice_line),
prod AS (
  SELECT t.track_id FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN media_type m ON m.media_type_id = t.media_type_id
  JOIN genre g ON g.genre_id = t.genre_id
),
tagged AS (
  SELECT CASE
           WHEN i.invoice_id IS NULL THEN 'no_invoice'
           WHEN CAST(i.invoice_date AS DATE) NOT BETWEEN DATE '2005-01-01' AND DATE '2030-12-31' THEN 'date_outside_calendar'
           WHEN s.customer_id IS NULL THEN 'no_customer'
           WHEN e.employee_id IS NULL THEN 'no_employee'
           WHEN p.track_id IS NULL THEN 'no_product'
           ELSE 'kept' END AS reason
  FROM lines l
  LEFT JOIN inv i ON i.invoice_id = l.invoice_id
  LEFT JOIN shopper s ON s.customer_id = i.customer_id
  LEFT JOIN employee e ON e.employee_id = s.support_rep_id
  LEFT JOIN prod p ON p.track_id = l.track_id
),
reasons AS (
  SELECT * FROM (VALUES ('no_invoice'), ('date_outside_calendar'), ('no_customer'), ('no_employee'),
                        ('no_product'), ('kept')) v(reason)
)
SELECT r.reason, count(t.reason) AS lines
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason
