-- Each line category's delivered revenue and share of all delivered revenue.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT category, sum(line_total) AS rev FROM l GROUP BY category)
SELECT category,
       round(rev, 0)::DOUBLE AS revenue,
       (CASE WHEN (sum(rev) OVER ()) = 0 THEN NULL ELSE sign(rev) * sign(sum(rev) OVER ()) * ((2000 * abs((rev) * 100)::HUGEINT + abs((sum(rev) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(rev) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_revenue
FROM g
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
