-- Registered customers without a delivered order and their orders of any other status.
WITH c AS (SELECT DISTINCT * FROM customers),
     h AS (SELECT DISTINCT * FROM order_headers),
     o AS (SELECT customer_id, count(*) AS n FROM h
           WHERE status IS DISTINCT FROM 'Delivered' GROUP BY customer_id)
SELECT c.customer_id, c.city, c.registration_date, coalesce(o.n, 0) AS other_orders
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.status = 'Delivered' AND h.customer_id = c.customer_id)
