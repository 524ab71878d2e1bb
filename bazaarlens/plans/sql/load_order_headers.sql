-- Order headers with exact repeated rows collapsed, late arrivals included.
SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, channel, city,
       timezone('UTC', ingested_at) AS ingested_at
FROM order_headers
