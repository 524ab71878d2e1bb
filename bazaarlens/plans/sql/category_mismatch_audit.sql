-- Lines whose recorded category differs from the catalogue's, counted by category pair.
WITH i AS (SELECT DISTINCT * FROM order_items),
     p AS (SELECT DISTINCT * FROM products)
SELECT i.category AS line_category, p.category AS product_category,
       count(*) AS lines, sum(i.line_total)::DOUBLE AS line_total
FROM i JOIN p ON i.product_id = p.product_id
WHERE i.category IS NOT NULL AND p.category IS NOT NULL AND i.category <> p.category
GROUP BY 1, 2
