-- Each known buyer's delivered orders numbered in time, with days since the previous one.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL)
SELECT order_id, customer_id, order_date,
       (row_number() OVER w)::INTEGER AS order_number,
       (order_date - lag(order_date) OVER w)::INTEGER AS days_since_previous
FROM h
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id)
