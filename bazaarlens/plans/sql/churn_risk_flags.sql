-- Repeat buyers with no delivered order in the 90 days before 2024-01-01.
WITH h AS (SELECT DISTINCT * FROM order_headers
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items),
     g AS (SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date
           FROM h GROUP BY customer_id
           HAVING count(*) >= 2 AND DATE '2024-01-01' - max(order_date) > 90),
     r AS (SELECT h.customer_id, sum(i.line_total) AS rev
           FROM h JOIN i ON h.order_id = i.order_id GROUP BY h.customer_id)
SELECT g.customer_id, g.orders, g.last_order_date,
       (DATE '2024-01-01' - g.last_order_date)::INTEGER AS days_inactive,
       coalesce(r.rev, 0)::DOUBLE AS lifetime_revenue
FROM g LEFT JOIN r ON g.customer_id = r.customer_id
