-- Registered customers by home city and month of their first dated delivered order.
WITH c AS (SELECT DISTINCT * FROM customers),
     h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND order_date IS NOT NULL),
     f AS (SELECT customer_id, min(order_date) AS first_date FROM h GROUP BY customer_id)
SELECT c.city, strftime(f.first_date, '%Y-%m') AS month, count(*) AS new_customers
FROM c JOIN f ON c.customer_id = f.customer_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
