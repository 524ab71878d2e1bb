-- Delivered buyers, orders and revenue by customer age band and gender.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     c AS (SELECT DISTINCT * FROM customers),
     j AS (SELECT l.order_id, l.customer_id, l.line_total, c.age, c.gender
           FROM l JOIN c ON l.customer_id = c.customer_id),
     b AS (SELECT CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
                       WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
                       WHEN age BETWEEN 55 AND 100 THEN '55-100' ELSE 'Unknown' END AS age_band,
                  coalesce(gender, 'Unknown') AS gender, order_id, customer_id, line_total
           FROM j)
SELECT age_band, gender,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS orders,
       round(sum(line_total), 0)::DOUBLE AS revenue,
       (CASE WHEN (count(DISTINCT customer_id)) = 0 THEN NULL ELSE sign(sum(line_total)) * sign(count(DISTINCT customer_id)) * ((2 * abs((sum(line_total)) * 100)::HUGEINT + abs((count(DISTINCT customer_id)) * 100)::HUGEINT) // (2 * abs((count(DISTINCT customer_id)) * 100)::HUGEINT))::DOUBLE / 1 END) AS revenue_per_customer
FROM b
GROUP BY age_band, gender
ORDER BY age_band, gender
