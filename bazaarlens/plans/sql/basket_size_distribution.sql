-- Delivered orders by number of lines, with units and share of orders.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     b AS (SELECT h.order_id, count(i.item_id)::INTEGER AS basket_lines, sum(i.quantity) AS units
           FROM h LEFT JOIN i ON h.order_id = i.order_id
           GROUP BY h.order_id),
     g AS (SELECT basket_lines, count(*) AS orders, coalesce(sum(units), 0)::BIGINT AS units
           FROM b GROUP BY basket_lines)
SELECT basket_lines, orders, units,
       (CASE WHEN (sum(orders) OVER ()) = 0 THEN NULL ELSE sign(orders) * sign(sum(orders) OVER ()) * ((2000 * abs((orders) * 100)::HUGEINT + abs((sum(orders) OVER ()) * 100)::HUGEINT) // (2 * abs((sum(orders) OVER ()) * 100)::HUGEINT))::DOUBLE / 10 END) AS pct_of_orders
FROM g
ORDER BY basket_lines
