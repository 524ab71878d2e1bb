-- The three best-selling products by delivered revenue within each catalogue category.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     p AS (SELECT DISTINCT * FROM products),
     g AS (SELECT p.category, p.product_id, p.product_name,
                  sum(l.quantity)::BIGINT AS units, sum(l.line_total) AS rev
           FROM l JOIN p ON l.product_id = p.product_id
           GROUP BY p.category, p.product_id, p.product_name),
     r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST, product_id) AS rk
           FROM g)
SELECT category, rk::INTEGER AS rank, product_id, product_name, units, rev::DOUBLE AS revenue
FROM r
WHERE rk <= 3
ORDER BY category NULLS FIRST, rank
