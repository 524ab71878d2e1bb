-- Buyers, orders, revenue, profit and revenue per buyer per order city.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id))
SELECT city,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS orders,
       round(sum(line_total), 0)::DOUBLE AS revenue,
       round(sum(profit), 0)::DOUBLE AS profit,
       (CASE WHEN (count(DISTINCT customer_id)) = 0 THEN NULL ELSE sign(sum(line_total)) * sign(count(DISTINCT customer_id)) * ((2 * abs((sum(line_total)) * 100)::HUGEINT + abs((count(DISTINCT customer_id)) * 100)::HUGEINT) // (2 * abs((count(DISTINCT customer_id)) * 100)::HUGEINT))::DOUBLE / 1 END) AS revenue_per_customer
FROM l
GROUP BY city
ORDER BY revenue DESC NULLS LAST, city NULLS FIRST
