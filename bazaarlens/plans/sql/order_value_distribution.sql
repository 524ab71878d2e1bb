-- Delivered orders and revenue per order value band, with share of orders.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     o AS (SELECT order_id, sum(line_total) AS v FROM l GROUP BY order_id HAVING sum(line_total) IS NOT NULL),
     b AS (SELECT CASE WHEN v >= 20000 THEN '20000+' WHEN v >= 5000 THEN '5000-19999'
                       WHEN v >= 2000 THEN '2000-4999' WHEN v >= 500 THEN '500-1999'
                       ELSE 'under 500' END AS value_band, v
           FROM o),
     g AS (SELECT value_band, count(*) AS orders, sum(v) AS rev FROM b GROUP BY value_band)
SELECT value_band, orders, rev::DOUBLE AS revenue,
       (CASE WHEN (sum(orders) OVER ()) = 0 THEN NULL ELSE sign(orders) * sign(sum(orders) OVER ()) * ((2000 * abs((orders) * 100)::HUGEINT + abs((sum(orders) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(orders) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_orders
FROM g
ORDER BY value_band
