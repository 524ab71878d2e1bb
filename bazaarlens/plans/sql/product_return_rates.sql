-- Orders, returned orders and returned units per product, over orders of every status.
WITH h AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     p AS (SELECT DISTINCT * FROM products),
     g AS (SELECT product_id,
                  count(DISTINCT order_id) AS orders,
                  count(DISTINCT CASE WHEN status = 'Returned' THEN order_id END) AS returned_orders,
                  coalesce(sum(CASE WHEN status = 'Returned' THEN quantity END), 0)::BIGINT AS returned_units
           FROM l GROUP BY product_id)
SELECT g.product_id, p.product_name, g.orders, g.returned_orders, g.returned_units,
       (CASE WHEN (g.orders) = 0 THEN NULL ELSE sign(g.returned_orders) * sign(g.orders) * ((2000 * abs((g.returned_orders) * 100)::HUGEINT + abs((g.orders) * 100)::HUGEINT) // (2 * abs((g.orders) * 100)::HUGEINT))::DOUBLE / 10 END) AS return_rate_pct
FROM g LEFT JOIN p ON g.product_id = p.product_id
