-- Share of payment methods among delivered orders per city tier, plus an All tier.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     t AS (SELECT h.payment_method, coalesce(ct.tier, 'Unknown') AS tier
           FROM h LEFT JOIN city_tiers ct ON h.city = ct.city),
     g AS (SELECT tier, payment_method, count(*) AS orders FROM t GROUP BY tier, payment_method
           UNION ALL
           SELECT 'All' AS tier, payment_method, count(*) AS orders FROM t GROUP BY payment_method)
SELECT tier, payment_method, orders,
       (CASE WHEN (sum(orders) OVER (PARTITION BY tier)) = 0 THEN NULL ELSE sign(orders) * sign(sum(orders) OVER (PARTITION BY tier)) * ((2000 * abs((orders) * 100)::HUGEINT + abs((sum(orders) OVER (PARTITION BY tier)) * 100)::HUGEINT) // (2 * abs((sum(orders) OVER (PARTITION BY tier)) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_in_tier
FROM g
ORDER BY tier, orders DESC, payment_method NULLS FIRST
