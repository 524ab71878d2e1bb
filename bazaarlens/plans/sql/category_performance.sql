-- Orders, units, revenue, profit, margin and mean discount per line category.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id))
SELECT category,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units_sold,
       round(sum(line_total), 0)::DOUBLE AS revenue,
       round(sum(profit), 0)::DOUBLE AS profit,
       (CASE WHEN (sum(line_total)) = 0 THEN NULL ELSE sign(sum(profit)) * sign(sum(line_total)) * ((2000 * abs((sum(profit)) * 100)::HUGEINT + abs((sum(line_total)) * 100)::HUGEINT) // (2 * abs((sum(line_total)) * 100)::HUGEINT))::DOUBLE / 10 END) AS margin_pct,
       (CASE WHEN (count(discount_pct)) = 0 THEN NULL ELSE sign(sum(discount_pct)) * sign(count(discount_pct)) * ((20 * abs((sum(discount_pct)) * 100)::HUGEINT + abs((count(discount_pct)) * 100)::HUGEINT) // (2 * abs((count(discount_pct)) * 100)::HUGEINT))::DOUBLE / 10 END) AS avg_discount_pct
FROM l
GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
