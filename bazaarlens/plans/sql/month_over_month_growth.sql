-- Delivered revenue per month, the previous calendar month's revenue and the growth rate.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id)),
     m AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  strftime(order_date - INTERVAL 1 MONTH, '%Y-%m') AS prev_month,
                  line_total
           FROM l WHERE order_date IS NOT NULL),
     g AS (SELECT month, sum(line_total) AS rev FROM m GROUP BY month)
SELECT a.month,
       a.rev::DOUBLE AS revenue,
       b.rev::DOUBLE AS prev_revenue,
       (CASE WHEN (b.rev) = 0 THEN NULL ELSE sign(a.rev - b.rev) * sign(b.rev) * ((2000 * abs((a.rev - b.rev) * 100)::HUGEINT + abs((b.rev) * 100)::HUGEINT) // (2 * abs((b.rev) * 100)::HUGEINT))::DOUBLE / 10 END) AS growth_pct
FROM g a
LEFT JOIN g b ON b.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY a.month
