-- Delivered revenue, profit and orders by month, order city and line category with all roll-ups.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     x AS (SELECT order_id, strftime(order_date, '%Y-%m') AS month, city, category, line_total, profit FROM l)
SELECT month, city, category,
       (grouping(month) + grouping(city) + grouping(category))::INTEGER AS grouping_level,
       count(DISTINCT order_id) AS orders,
       sum(line_total)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit
FROM x
GROUP BY GROUPING SETS ((month, city, category), (month, city), (month), ())
