-- Rows behind each registered view of the deduplicated tables.
SELECT 'shop_customers' AS view_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'shop_products', count(*) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'shop_orders', count(*) FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL SELECT 'shop_order_items', count(*) FROM (SELECT DISTINCT * FROM order_items)
