-- Per RFM segment: share of registered customers, share of revenue, revenue at risk from a 10% loss.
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
     reg AS (SELECT count(DISTINCT customer_id) AS n FROM customers),
     g AS (SELECT segment, count(*) AS customers, sum(monetary) AS m_sum FROM seg GROUP BY segment)
SELECT segment, customers,
       (CASE WHEN (reg.n) = 0 THEN NULL ELSE sign(customers) * sign(reg.n) * ((2000 * abs((customers) * 100)::HUGEINT + abs((reg.n) * 100)::HUGEINT) // (2 * abs((reg.n) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_customers,
       (CASE WHEN (sum(m_sum) OVER ()) = 0 THEN NULL ELSE sign(m_sum) * sign(sum(m_sum) OVER ()) * ((2000 * abs((m_sum) * 100)::HUGEINT + abs((sum(m_sum) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(m_sum) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_revenue,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign(m_sum * 10) * sign(100) * ((2 * abs((m_sum * 10) * 100)::HUGEINT + abs((100) * 100)::HUGEINT) // (2 * abs((100) * 100)::HUGEINT))::DOUBLE / 1 END) AS revenue_at_risk
FROM g, reg
ORDER BY pct_of_revenue DESC NULLS LAST, segment
