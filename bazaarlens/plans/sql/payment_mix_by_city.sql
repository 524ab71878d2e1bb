-- Share of delivered orders per payment method within each order city.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     g AS (SELECT city, payment_method, count(*) AS orders FROM h GROUP BY city, payment_method)
SELECT city, payment_method, orders,
       (CASE WHEN (sum(orders) OVER (PARTITION BY city)) = 0 THEN NULL ELSE sign(orders) * sign(sum(orders) OVER (PARTITION BY city)) * ((2000 * abs((orders) * 100)::HUGEINT + abs((sum(orders) OVER (PARTITION BY city)) * 100)::HUGEINT) // (2 * abs((sum(orders) OVER (PARTITION BY city)) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_in_city
FROM g
ORDER BY city NULLS FIRST, orders DESC, payment_method NULLS FIRST
