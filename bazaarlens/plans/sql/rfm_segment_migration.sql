-- Buyers moving between RFM segments from 2023-07-01 to 2024-01-01, each scored on earlier orders.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     b AS (SELECT 1 AS at_end, customer_id, count(DISTINCT order_id) AS frequency,
                  round(sum(line_total), 0) AS monetary,
                  (DATE '2024-01-01' - max(order_date))::INTEGER AS recency_days
           FROM l WHERE order_date < DATE '2024-01-01' GROUP BY customer_id
           UNION ALL
           SELECT 0 AS at_end, customer_id, count(DISTINCT order_id) AS frequency,
                  round(sum(line_total), 0) AS monetary,
                  (DATE '2023-07-01' - max(order_date))::INTEGER AS recency_days
           FROM l WHERE order_date < DATE '2023-07-01' GROUP BY customer_id),
     s AS (SELECT at_end, customer_id,
                  CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4
                       WHEN recency_days <= 120 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END
                + CASE WHEN frequency >= 8 THEN 5 WHEN frequency >= 5 THEN 4
                       WHEN frequency >= 3 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END
                + CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 20000 THEN 4
                       WHEN monetary >= 10000 THEN 3 WHEN monetary >= 5000 THEN 2 ELSE 1 END AS score
           FROM b),
     seg AS (SELECT at_end, customer_id,
                    CASE WHEN score >= 13 THEN 'Champions' WHEN score >= 10 THEN 'Loyal Customers'
                         WHEN score >= 7 THEN 'Potential Loyalists' WHEN score >= 5 THEN 'At Risk'
                         ELSE 'Lost' END AS segment
             FROM s)
SELECT coalesce(a.segment, 'None') AS from_segment, z.segment AS to_segment, count(*) AS customers
FROM (SELECT * FROM seg WHERE at_end = 1) z
LEFT JOIN (SELECT * FROM seg WHERE at_end = 0) a ON a.customer_id = z.customer_id
GROUP BY 1, 2
ORDER BY 1, 2
