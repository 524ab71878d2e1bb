-- Share of each first-purchase month cohort with a delivered order in each month.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
           FROM h WHERE order_date IS NOT NULL GROUP BY customer_id),
     a AS (SELECT f.cohort_month, strftime(h.order_date, '%Y-%m') AS activity_month,
                  count(DISTINCT h.customer_id) AS active_customers
           FROM h JOIN f ON h.customer_id = f.customer_id
           GROUP BY 1, 2),
     s AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY cohort_month)
SELECT a.cohort_month, s.cohort_customers, a.activity_month, a.active_customers,
       (CASE WHEN (s.cohort_customers) = 0 THEN NULL ELSE sign(a.active_customers) * sign(s.cohort_customers) * ((2000 * abs((a.active_customers) * 100)::HUGEINT + abs((s.cohort_customers) * 100)::HUGEINT) // (2 * abs((s.cohort_customers) * 100)::HUGEINT))::DOUBLE / 10 END) AS retention_rate_pct
FROM a JOIN s ON a.cohort_month = s.cohort_month
ORDER BY a.cohort_month, a.activity_month NULLS FIRST
