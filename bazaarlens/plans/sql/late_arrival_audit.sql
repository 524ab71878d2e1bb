-- Per order month, headers ingested after the month's last day plus two days.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
     g AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  count(*) AS orders,
                  count(*) FILTER (WHERE timezone('UTC', ingested_at)::DATE > last_day(order_date) + 2) AS late_orders,
                  max(timezone('UTC', ingested_at)::DATE - order_date)::INTEGER AS max_delay_days
           FROM h GROUP BY 1)
SELECT month, orders, late_orders,
       (CASE WHEN (orders) = 0 THEN NULL ELSE sign(late_orders) * sign(orders) * ((2000 * abs((late_orders) * 100)::HUGEINT + abs((orders) * 100)::HUGEINT) // (2 * abs((orders) * 100)::HUGEINT))::DOUBLE / 10 END) AS late_pct,
       max_delay_days
FROM g
ORDER BY month
