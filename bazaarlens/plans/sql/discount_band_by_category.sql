-- Orders, revenue and margin per line category and discount band.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     b AS (SELECT category,
                  CASE WHEN discount_pct = 0 THEN '0% (No Discount)'
                       WHEN discount_pct BETWEEN 1 AND 10 THEN '1-10%'
                       WHEN discount_pct BETWEEN 11 AND 20 THEN '11-20%'
                       ELSE '20%+' END AS discount_band,
                  order_id, line_total, profit
           FROM l)
SELECT category, discount_band,
       count(DISTINCT order_id) AS orders,
       round(sum(line_total), 0)::DOUBLE AS revenue,
       (CASE WHEN (sum(line_total)) = 0 THEN NULL ELSE sign(sum(profit)) * sign(sum(line_total)) * ((2000 * abs((sum(profit)) * 100)::HUGEINT + abs((sum(line_total)) * 100)::HUGEINT) // (2 * abs((sum(line_total)) * 100)::HUGEINT))::DOUBLE / 10 END) AS margin_pct
FROM b
GROUP BY category, discount_band
ORDER BY category NULLS FIRST, discount_band
