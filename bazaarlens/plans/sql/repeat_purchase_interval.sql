-- Mean days between consecutive dated delivered orders for every repeat buyer.
WITH h AS (SELECT DISTINCT * FROM order_headers
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id,
       count(*) AS dated_orders,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (max(order_date) - min(order_date))::DOUBLE / (count(*) - 1)::DOUBLE AS mean_gap_days
FROM h
GROUP BY customer_id
HAVING count(*) >= 2
