-- Days from order date to the first 'Delivered' change in the status feed.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
     u AS (SELECT DISTINCT * FROM order_updates),
     d AS (SELECT order_id, min(updated_at) AS delivered_at FROM u WHERE status = 'Delivered' GROUP BY order_id)
SELECT h.order_id, h.order_date, h.city, h.channel, timezone('UTC', d.delivered_at) AS delivered_at,
       (timezone('UTC', d.delivered_at)::DATE - h.order_date)::INTEGER AS lead_days
FROM h JOIN d ON h.order_id = d.order_id
