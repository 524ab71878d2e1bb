-- Buyers ranked by delivered revenue with their cumulative share of the total.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items WHERE line_total IS NOT NULL),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT customer_id, sum(line_total) AS rev FROM l GROUP BY customer_id),
     r AS (SELECT customer_id, rev,
                  row_number() OVER (ORDER BY rev DESC, customer_id) AS revenue_rank,
                  sum(rev) OVER (ORDER BY rev DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
                  sum(rev) OVER () AS total
           FROM g)
SELECT customer_id, rev::DOUBLE AS revenue, revenue_rank,
       CASE WHEN total <> 0 THEN running::DOUBLE / total::DOUBLE END AS cumulative_share
FROM r
