-- The ten products with the largest rounded delivered revenue, catalogue name and category.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     p AS (SELECT DISTINCT * FROM products),
     g AS (SELECT p.product_id, p.product_name, p.category,
                  sum(l.quantity)::BIGINT AS units_sold,
                  round(sum(l.line_total), 0)::DOUBLE AS revenue,
                  round(sum(l.profit), 0)::DOUBLE AS profit,
                  (CASE WHEN (count(l.discount_pct)) = 0 THEN NULL ELSE sign(sum(l.discount_pct)) * sign(count(l.discount_pct)) * ((20 * abs((sum(l.discount_pct)) * 100)::HUGEINT + abs((count(l.discount_pct)) * 100)::HUGEINT) // (2 * abs((count(l.discount_pct)) * 100)::HUGEINT))::DOUBLE / 10 END) AS avg_discount
           FROM l JOIN p ON l.product_id = p.product_id
           GROUP BY p.product_id, p.product_name, p.category)
SELECT product_name, category, units_sold, revenue, profit, avg_discount
FROM g
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 10
