-- Delivered orders and revenue placed outside the buyer's home city.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     c AS (SELECT DISTINCT * FROM customers),
     i AS (SELECT DISTINCT * FROM order_items),
     x AS (SELECT h.order_id, c.city AS home_city, h.city AS order_city
           FROM h JOIN c ON h.customer_id = c.customer_id
           WHERE c.city IS NOT NULL AND h.city IS NOT NULL AND c.city <> h.city),
     r AS (SELECT order_id, sum(line_total) AS rev FROM i GROUP BY order_id)
SELECT x.home_city, x.order_city, count(*) AS orders, coalesce(sum(r.rev), 0)::DOUBLE AS revenue
FROM x LEFT JOIN r ON x.order_id = r.order_id
GROUP BY 1, 2
ORDER BY 1, 2
