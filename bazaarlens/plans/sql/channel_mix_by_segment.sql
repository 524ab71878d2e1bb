-- Delivered orders and revenue of each RFM segment by sales channel, with the channel's share.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     b AS (SELECT customer_id,
                  count(DISTINCT order_id) AS frequency,
                  round(sum(line_total), 0) AS monetary,
                  (DATE '2024-01-01' - max(order_date))::INTEGER AS recency_days
           FROM l GROUP BY customer_id),
     s AS (SELECT customer_id,
                  CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4
                       WHEN recency_days <= 120 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END
                + CASE WHEN frequency >= 8 THEN 5 WHEN frequency >= 5 THEN 4
                       WHEN frequency >= 3 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END
                + CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 20000 THEN 4
                       WHEN monetary >= 10000 THEN 3 WHEN monetary >= 5000 THEN 2 ELSE 1 END AS score
           FROM b),
     seg AS (SELECT customer_id,
                    CASE WHEN score >= 13 THEN 'Champions' WHEN score >= 10 THEN 'Loyal Customers'
                         WHEN score >= 7 THEN 'Potential Loyalists' WHEN score >= 5 THEN 'At Risk'
                         ELSE 'Lost' END AS segment
             FROM s),
     g AS (SELECT seg.segment, l.channel, count(DISTINCT l.order_id) AS orders, sum(l.line_total) AS rev
           FROM l JOIN seg ON l.customer_id IS NOT DISTINCT FROM seg.customer_id
           GROUP BY seg.segment, l.channel)
SELECT segment, channel, orders,
       round(rev, 0)::DOUBLE AS revenue,
       (CASE WHEN (sum(rev) OVER (PARTITION BY segment)) = 0 THEN NULL ELSE sign(rev) * sign(sum(rev) OVER (PARTITION BY segment)) * ((2000 * abs((rev) * 100)::HUGEINT + abs((sum(rev) OVER (PARTITION BY segment)) * 100)::HUGEINT) // (2 * abs((sum(rev) OVER (PARTITION BY segment)) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_segment_revenue
FROM g
ORDER BY segment, revenue DESC NULLS LAST, channel NULLS FIRST
