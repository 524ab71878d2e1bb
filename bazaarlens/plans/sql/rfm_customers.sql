-- Fixed-threshold RFM scores and segment of every known customer with delivered lines.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     c AS (SELECT DISTINCT * FROM customers),
     b AS (SELECT customer_id,
                  max(order_date) AS last_order_date,
                  count(DISTINCT order_id) AS frequency,
                  round(sum(line_total), 0) AS monetary,
                  (DATE '2024-01-01' - max(order_date))::INTEGER AS recency_days
           FROM l GROUP BY customer_id),
     s AS (SELECT *,
                  CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4
                       WHEN recency_days <= 120 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END AS r_score,
                  CASE WHEN frequency >= 8 THEN 5 WHEN frequency >= 5 THEN 4
                       WHEN frequency >= 3 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS f_score,
                  CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 20000 THEN 4
                       WHEN monetary >= 10000 THEN 3 WHEN monetary >= 5000 THEN 2 ELSE 1 END AS m_score
           FROM b)
SELECT s.customer_id, c.city, c.age, c.gender, s.last_order_date, s.frequency,
       s.monetary::DOUBLE AS monetary, s.recency_days,
       s.r_score::INTEGER AS r_score, s.f_score::INTEGER AS f_score, s.m_score::INTEGER AS m_score,
       (s.r_score + s.f_score + s.m_score)::INTEGER AS rfm_score,
       CASE WHEN s.r_score + s.f_score + s.m_score >= 13 THEN 'Champions'
            WHEN s.r_score + s.f_score + s.m_score >= 10 THEN 'Loyal Customers'
            WHEN s.r_score + s.f_score + s.m_score >= 7 THEN 'Potential Loyalists'
            WHEN s.r_score + s.f_score + s.m_score >= 5 THEN 'At Risk'
            ELSE 'Lost' END AS customer_segment
FROM s JOIN c ON s.customer_id = c.customer_id
ORDER BY rfm_score DESC, s.customer_id
