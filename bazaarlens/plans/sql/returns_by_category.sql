-- Return rate and returned value per line category, over orders of every status.
WITH h AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT category,
                  count(DISTINCT order_id) AS orders,
                  count(DISTINCT CASE WHEN status = 'Returned' THEN order_id END) AS returned_orders,
                  sum(CASE WHEN status = 'Returned' THEN line_total END) AS returned_rev
           FROM l GROUP BY category)
SELECT category, orders, returned_orders,
       (CASE WHEN (orders) = 0 THEN NULL ELSE sign(returned_orders) * sign(orders) * ((2000 * abs((returned_orders) * 100)::HUGEINT + abs((orders) * 100)::HUGEINT) // (2 * abs((orders) * 100)::HUGEINT))::DOUBLE / 10 END) AS return_rate_pct,
       coalesce(round(returned_rev, 0), 0)::DOUBLE AS returned_value
FROM g
ORDER BY return_rate_pct DESC NULLS LAST, category NULLS FIRST
