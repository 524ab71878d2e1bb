-- Count and share of all distinct orders per stored status.
WITH h AS (SELECT DISTINCT * FROM order_headers),
     g AS (SELECT status, count(*) AS order_count FROM h GROUP BY status)
SELECT status,
       order_count,
       (CASE WHEN (sum(order_count) OVER ()) = 0 THEN NULL ELSE sign(order_count) * sign(sum(order_count) OVER ()) * ((2000 * abs((order_count) * 100)::HUGEINT + abs((sum(order_count) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(order_count) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_total
FROM g
ORDER BY order_count DESC, status NULLS FIRST
