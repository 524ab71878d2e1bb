-- Delivered revenue, orders and units per day with a trailing seven-day revenue total.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     d AS (SELECT order_date, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
                  sum(line_total) AS rev
           FROM l WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, orders, units,
       rev::DOUBLE AS revenue,
       (sum(rev) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::DOUBLE AS revenue_7d
FROM d
ORDER BY order_date
