-- Days from registration to first dated delivered order per registered customer.
WITH c AS (SELECT DISTINCT * FROM customers WHERE registration_date IS NOT NULL),
     h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND order_date IS NOT NULL),
     f AS (SELECT customer_id, min(order_date) AS first_order_date FROM h GROUP BY customer_id)
SELECT c.customer_id, c.registration_date, f.first_order_date,
       (f.first_order_date - c.registration_date)::INTEGER AS days_to_first_order
FROM c JOIN f ON c.customer_id = f.customer_id
