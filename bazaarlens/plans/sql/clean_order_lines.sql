-- Distinct order lines whose stored totals agree with price, quantity and cost.
WITH i AS (SELECT DISTINCT * FROM order_items),
     bad AS (SELECT item_id FROM i
             WHERE (sale_price IS NOT NULL AND quantity IS NOT NULL AND line_total IS NOT NULL
                    AND (sale_price * quantity)::DECIMAL(38, 2) <> line_total)
                OR (line_total IS NOT NULL AND cost_price IS NOT NULL AND quantity IS NOT NULL AND profit IS NOT NULL
                    AND (line_total - cost_price * quantity)::DECIMAL(38, 2) <> profit))
SELECT * FROM i WHERE item_id NOT IN (SELECT item_id FROM bad)
