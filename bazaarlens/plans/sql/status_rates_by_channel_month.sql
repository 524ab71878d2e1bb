-- Return and cancellation rates of all dated orders by month and channel.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
     g AS (SELECT strftime(order_date, '%Y-%m') AS month, channel, count(*) AS orders,
                  count(*) FILTER (WHERE status = 'Returned') AS ret,
                  count(*) FILTER (WHERE status = 'Cancelled') AS can
           FROM h GROUP BY 1, 2)
SELECT month, channel, orders,
       (CASE WHEN (orders) = 0 THEN NULL ELSE sign(ret) * sign(orders) * ((2000 * abs((ret) * 100)::HUGEINT + abs((orders) * 100)::HUGEINT) // (2 * abs((orders) * 100)::HUGEINT))::DOUBLE / 10 END) AS returned_pct,
       (CASE WHEN (orders) = 0 THEN NULL ELSE sign(can) * sign(orders) * ((2000 * abs((can) * 100)::HUGEINT + abs((orders) * 100)::HUGEINT) // (2 * abs((orders) * 100)::HUGEINT))::DOUBLE / 10 END) AS cancelled_pct
FROM g
ORDER BY month, channel NULLS FIRST
