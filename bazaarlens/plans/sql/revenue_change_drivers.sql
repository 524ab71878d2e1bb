-- Change of delivered revenue per line category from July-September to October-December 2023, by cause.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers
           WHERE status = 'Delivered' AND order_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'),
     i AS (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL AND line_total IS NOT NULL AND quantity > 0),
     p AS (SELECT category, product_id,
                  coalesce(sum(quantity) FILTER (WHERE order_date < DATE '2023-10-01'), 0) AS q0,
                  coalesce(sum(unit_price * quantity) FILTER (WHERE order_date < DATE '2023-10-01'), 0) AS u0,
                  coalesce(sum(line_total) FILTER (WHERE order_date < DATE '2023-10-01'), 0) AS a0,
                  coalesce(sum(quantity) FILTER (WHERE order_date >= DATE '2023-10-01'), 0) AS q1,
                  coalesce(sum(unit_price * quantity) FILTER (WHERE order_date >= DATE '2023-10-01'), 0) AS u1,
                  coalesce(sum(line_total) FILTER (WHERE order_date >= DATE '2023-10-01'), 0) AS a1
           FROM i JOIN h USING (order_id) GROUP BY category, product_id),
     e AS (SELECT category, a0, a1, q0 > 0 AND q1 > 0 AS in_both,
                  (q1 - q0) * (a0 / nullif(q0, 0)) AS volume,
                  q1 * (u1 / nullif(q1, 0) - u0 / nullif(q0, 0)) AS price,
                  q1 * ((a1 - u1) / nullif(q1, 0) - (a0 - u0) / nullif(q0, 0)) AS discount
           FROM p)
SELECT category,
       sum(a0)::DOUBLE AS base_revenue,
       sum(a1)::DOUBLE AS new_revenue,
       round(coalesce(sum(volume) FILTER (WHERE in_both), 0), 2)::DOUBLE AS volume_effect,
       round(coalesce(sum(price) FILTER (WHERE in_both), 0), 2)::DOUBLE AS price_effect,
       round(coalesce(sum(discount) FILTER (WHERE in_both), 0), 2)::DOUBLE AS discount_effect,
       coalesce(sum(a1 - a0) FILTER (WHERE NOT in_both), 0)::DOUBLE AS range_effect
FROM e
GROUP BY category
ORDER BY category NULLS FIRST
