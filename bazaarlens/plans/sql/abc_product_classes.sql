-- Products classed A, B or C by the delivered revenue share of products ranked ahead of them.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND line_total IS NOT NULL),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT product_id, sum(line_total) AS rev FROM l GROUP BY product_id),
     r AS (SELECT product_id, rev,
                  sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead,
                  sum(rev) OVER () AS total
           FROM g),
     s AS (SELECT product_id, rev,
                  CASE WHEN total <> 0 THEN coalesce(ahead, 0)::DOUBLE / total::DOUBLE END AS share_before
           FROM r)
SELECT product_id, rev::DOUBLE AS revenue, share_before,
       CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
