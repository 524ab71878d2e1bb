-- Monthly delivered revenue and buyers from first orders against later orders.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     n AS (SELECT order_id, customer_id, order_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS rn
           FROM h),
     j AS (SELECT * FROM n JOIN i USING (order_id))
SELECT strftime(order_date, '%Y-%m') AS month,
       coalesce(sum(CASE WHEN rn = 1 THEN line_total END), 0)::DOUBLE AS new_customer_revenue,
       coalesce(sum(CASE WHEN rn > 1 THEN line_total END), 0)::DOUBLE AS returning_customer_revenue,
       count(DISTINCT CASE WHEN rn = 1 THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN rn > 1 THEN customer_id END) AS returning_customers
FROM j
GROUP BY 1
ORDER BY 1 NULLS FIRST
