-- Monthly share of each payment method among dated delivered orders.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND order_date IS NOT NULL),
     g AS (SELECT strftime(order_date, '%Y-%m') AS month, payment_method, count(*) AS orders
           FROM h GROUP BY 1, 2)
SELECT month, payment_method, orders,
       (CASE WHEN (sum(orders) OVER (PARTITION BY month)) = 0 THEN NULL ELSE sign(orders) * sign(sum(orders) OVER (PARTITION BY month)) * ((2000 * abs((orders) * 100)::HUGEINT + abs((sum(orders) OVER (PARTITION BY month)) * 100)::HUGEINT) // (2 * abs((sum(orders) OVER (PARTITION BY month)) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_in_month
FROM g
ORDER BY month, orders DESC, payment_method NULLS FIRST
