-- Size, habits and value of each RFM segment, buyers scored per customer_id alone.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     b AS (SELECT customer_id,
                  count(DISTINCT order_id) AS frequency,
                  round(sum(line_total), 0) AS monetary,
                  (DATE '2024-01-01' - max(order_date))::INTEGER AS recency_days
           FROM l GROUP BY customer_id),
     s AS (SELECT *,
                  CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4
                       WHEN recency_days <= 120 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END
                + CASE WHEN frequency >= 8 THEN 5 WHEN frequency >= 5 THEN 4
                       WHEN frequency >= 3 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END
                + CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 20000 THEN 4
                       WHEN monetary >= 10000 THEN 3 WHEN monetary >= 5000 THEN 2 ELSE 1 END AS score
           FROM b),
     seg AS (SELECT *,
                    CASE WHEN score >= 13 THEN 'Champions' WHEN score >= 10 THEN 'Loyal Customers'
                         WHEN score >= 7 THEN 'Potential Loyalists' WHEN score >= 5 THEN 'At Risk'
                         ELSE 'Lost' END AS segment
             FROM s),
     g AS (SELECT segment, count(*) AS customers, sum(frequency) AS f_sum,
                  sum(recency_days) AS r_sum, count(recency_days) AS r_n,
                  sum(monetary) AS m_sum, count(monetary) AS m_n
           FROM seg GROUP BY segment)
SELECT segment,
       customers,
       (CASE WHEN (customers) = 0 THEN NULL ELSE sign(f_sum) * sign(customers) * ((20 * abs((f_sum) * 100)::HUGEINT + abs((customers) * 100)::HUGEINT) // (2 * abs((customers) * 100)::HUGEINT))::DOUBLE / 10 END) AS avg_orders,
       (CASE WHEN (r_n) = 0 THEN NULL ELSE sign(r_sum) * sign(r_n) * ((2 * abs((r_sum) * 100)::HUGEINT + abs((r_n) * 100)::HUGEINT) // (2 * abs((r_n) * 100)::HUGEINT))::DOUBLE / 1 END) AS avg_recency_days,
       (CASE WHEN (m_n) = 0 THEN NULL ELSE sign(m_sum) * sign(m_n) * ((2 * abs((m_sum) * 100)::HUGEINT + abs((m_n) * 100)::HUGEINT) // (2 * abs((m_n) * 100)::HUGEINT))::DOUBLE / 1 END) AS avg_spend,
       round(m_sum, 0)::DOUBLE AS total_spend,
       (CASE WHEN (sum(m_sum) OVER ()) = 0 THEN NULL ELSE sign(m_sum) * sign(sum(m_sum) OVER ()) * ((2000 * abs((m_sum) * 100)::HUGEINT + abs((sum(m_sum) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(m_sum) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_revenue
FROM g
ORDER BY avg_spend DESC NULLS LAST, segment
