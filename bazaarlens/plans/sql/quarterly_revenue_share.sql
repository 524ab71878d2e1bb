-- Delivered revenue per calendar quarter and its share of the year.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
                  sum(line_total) AS rev
           FROM l WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, quarter,
       round(rev, 0)::DOUBLE AS revenue,
       (CASE WHEN (sum(rev) OVER (PARTITION BY year)) = 0 THEN NULL ELSE sign(rev) * sign(sum(rev) OVER (PARTITION BY year)) * ((2000 * abs((rev) * 100)::HUGEINT + abs((sum(rev) OVER (PARTITION BY year)) * 100)::HUGEINT) // (2 * abs((sum(rev) OVER (PARTITION BY year)) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_year
FROM g
ORDER BY year, quarter
