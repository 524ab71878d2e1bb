-- Order cities ranked by distinct buyers and by revenue, ties sharing a rank.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     g AS (SELECT city, count(DISTINCT customer_id) AS customers, sum(line_total) AS rev
           FROM l GROUP BY city)
SELECT city, customers,
       round(rev, 0)::DOUBLE AS revenue,
       (rank() OVER (ORDER BY customers DESC))::INTEGER AS customer_rank,
       (rank() OVER (ORDER BY rev DESC NULLS LAST))::INTEGER AS revenue_rank
FROM g
ORDER BY revenue_rank, city NULLS FIRST
