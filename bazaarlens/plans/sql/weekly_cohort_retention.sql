-- Share of each first-purchase week's cohort (weeks from Monday) active in each later week.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     w AS (SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week FROM h),
     f AS (SELECT customer_id, min(week) AS cohort_week FROM w WHERE week IS NOT NULL GROUP BY customer_id),
     a AS (SELECT f.cohort_week, w.week AS activity_week, count(*) AS active_customers
           FROM w JOIN f ON w.customer_id = f.customer_id
           GROUP BY 1, 2),
     s AS (SELECT cohort_week, count(*) AS cohort_customers FROM f GROUP BY cohort_week)
SELECT a.cohort_week, s.cohort_customers, a.activity_week, a.active_customers,
       (CASE WHEN (s.cohort_customers) = 0 THEN NULL ELSE sign(a.active_customers) * sign(s.cohort_customers) * ((2000 * abs((a.active_customers) * 100)::HUGEINT + abs((s.cohort_customers) * 100)::HUGEINT) // (2 * abs((s.cohort_customers) * 100)::HUGEINT))::DOUBLE / 10 END) AS retention_rate_pct
FROM a JOIN s ON a.cohort_week = s.cohort_week
ORDER BY a.cohort_week, a.activity_week NULLS FIRST
