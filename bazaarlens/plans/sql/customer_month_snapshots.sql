-- Every buyer at each month end of 2023: orders up to then and over the 90 days after it.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT h.*, coalesce((SELECT sum(line_total) FROM i WHERE i.order_id = h.order_id), 0) AS revenue FROM h),
     s AS (SELECT last_day(m::DATE) AS snapshot_date FROM generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) t(m)),
     c AS (SELECT customer_id, snapshot_date, count(DISTINCT category) AS categories
           FROM s JOIN h ON order_date <= snapshot_date JOIN i USING (order_id) GROUP BY ALL)
SELECT customer_id,
       snapshot_date,
       count(*) FILTER (WHERE order_date <= snapshot_date) AS orders_to_date,
       sum(revenue) FILTER (WHERE order_date <= snapshot_date)::DOUBLE AS revenue_to_date,
       coalesce(any_value(categories), 0) AS categories_to_date,
       (snapshot_date - max(order_date) FILTER (WHERE order_date <= snapshot_date))::INTEGER AS recency_days,
       count(*) FILTER (WHERE order_date BETWEEN snapshot_date - 89 AND snapshot_date) AS orders_90d,
       coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN snapshot_date - 89 AND snapshot_date), 0)::DOUBLE AS revenue_90d,
       CASE WHEN snapshot_date + 90 <= DATE '2023-12-31'
            THEN count(*) FILTER (WHERE order_date BETWEEN snapshot_date + 1 AND snapshot_date + 90) END AS next_orders_90d,
       CASE WHEN snapshot_date + 90 <= DATE '2023-12-31'
            THEN coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN snapshot_date + 1 AND snapshot_date + 90), 0) END::DOUBLE AS next_revenue_90d
FROM o CROSS JOIN s LEFT JOIN c USING (customer_id, snapshot_date)
GROUP BY customer_id, snapshot_date
HAVING count(*) FILTER (WHERE order_date <= snapshot_date) > 0
