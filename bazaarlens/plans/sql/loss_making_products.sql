-- Products whose delivered lines lose money overall.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     p AS (SELECT DISTINCT * FROM products),
     g AS (SELECT product_id, count(*) AS lines, sum(quantity)::BIGINT AS units,
                  sum(line_total) AS rev, sum(profit) AS prof
           FROM l GROUP BY product_id HAVING sum(profit) < 0)
SELECT g.product_id, p.product_name, g.lines, g.units,
       g.rev::DOUBLE AS revenue, g.prof::DOUBLE AS profit
FROM g LEFT JOIN p ON g.product_id = p.product_id
ORDER BY profit, g.product_id
