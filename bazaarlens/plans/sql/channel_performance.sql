-- Orders, revenue, mean line value and margin per sales channel.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id))
SELECT channel,
       count(DISTINCT order_id) AS orders,
       round(sum(line_total), 0)::DOUBLE AS revenue,
       (CASE WHEN (count(line_total)) = 0 THEN NULL ELSE sign(sum(line_total)) * sign(count(line_total)) * ((2 * abs((sum(line_total)) * 100)::HUGEINT + abs((count(line_total)) * 100)::HUGEINT) // (2 * abs((count(line_total)) * 100)::HUGEINT))::DOUBLE / 1 END) AS avg_order_value,
       (CASE WHEN (sum(line_total)) = 0 THEN NULL ELSE sign(sum(profit)) * sign(sum(line_total)) * ((2000 * abs((sum(profit)) * 100)::HUGEINT + abs((sum(line_total)) * 100)::HUGEINT) // (2 * abs((sum(line_total)) * 100)::HUGEINT))::DOUBLE / 10 END) AS margin_pct
FROM l
GROUP BY channel
ORDER BY revenue DESC NULLS LAST, channel NULLS FIRST
