-- Realised share of list price per product on delivered lines.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items WHERE quantity IS NOT NULL AND line_total IS NOT NULL),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     p AS (SELECT DISTINCT * FROM products),
     g AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS rev FROM l GROUP BY product_id)
SELECT g.product_id,
       p.price::DOUBLE AS list_price,
       g.units::BIGINT AS units,
       (p.price * g.units)::DOUBLE AS list_value,
       g.rev::DOUBLE AS realised_value,
       (CASE WHEN (p.price * g.units) = 0 THEN NULL ELSE sign(g.rev) * sign(p.price * g.units) * ((2000 * abs((g.rev) * 100)::HUGEINT + abs((p.price * g.units) * 100)::HUGEINT) // (2 * abs((p.price * g.units) * 100)::HUGEINT))::DOUBLE / 10 END) AS realised_pct
FROM g JOIN p ON g.product_id = p.product_id
