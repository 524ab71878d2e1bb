-- Every failed arithmetic check of a distinct order line, in exact decimals.
WITH i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT item_id, order_id, 'line_total' AS check_name,
                  (sale_price * quantity)::DECIMAL(38, 2) AS expected, line_total AS stored
           FROM i
           UNION ALL
           SELECT item_id, order_id, 'profit' AS check_name,
                  (line_total - cost_price * quantity)::DECIMAL(38, 2) AS expected, profit AS stored
           FROM i)
SELECT item_id, order_id, check_name, expected, stored
FROM c
WHERE expected IS NOT NULL AND stored IS NOT NULL AND expected <> stored
