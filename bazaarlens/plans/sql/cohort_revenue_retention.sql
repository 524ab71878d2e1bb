-- Delivered revenue of each first-purchase cohort per month, relative to its first month.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items),
     f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
           FROM h WHERE order_date IS NOT NULL GROUP BY customer_id),
     j AS (SELECT f.cohort_month, strftime(h.order_date, '%Y-%m') AS activity_month, i.line_total
           FROM h JOIN f ON h.customer_id = f.customer_id
                  JOIN i ON i.order_id = h.order_id
           WHERE h.order_date IS NOT NULL),
     g AS (SELECT cohort_month, activity_month, sum(line_total) AS rev FROM j GROUP BY 1, 2),
     x AS (SELECT *, sum(CASE WHEN activity_month = cohort_month THEN rev END)
                        OVER (PARTITION BY cohort_month) AS first_rev
           FROM g)
SELECT cohort_month, activity_month, rev::DOUBLE AS revenue,
       (CASE WHEN (first_rev) = 0 THEN NULL ELSE sign(rev) * sign(first_rev) * ((2000 * abs((rev) * 100)::HUGEINT + abs((first_rev) * 100)::HUGEINT) // (2 * abs((first_rev) * 100)::HUGEINT))::DOUBLE / 10 END) AS revenue_pct_of_first
FROM x
ORDER BY cohort_month, activity_month
