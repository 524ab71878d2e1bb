-- Each distinct line of a delivered order with its order's attributes.
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.item_id, i.order_id, h.customer_id, h.order_date, h.channel, h.city, h.payment_method,
       i.product_id, i.category, i.quantity, i.discount_pct, i.line_total, i.profit
FROM i JOIN h ON i.order_id = h.order_id
