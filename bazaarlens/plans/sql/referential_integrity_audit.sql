-- Child rows, orphans and null keys for each foreign key among the shop tables.
WITH i AS (SELECT DISTINCT * FROM order_items),
     h AS (SELECT DISTINCT * FROM order_headers),
     u AS (SELECT DISTINCT * FROM order_updates)
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS child_rows,
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys
FROM i
UNION ALL
SELECT 'order_items', 'product_id', 'products',
       count(*) FILTER (WHERE product_id IS NOT NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
       count(*) FILTER (WHERE product_id IS NULL)
FROM i
UNION ALL
SELECT 'order_headers', 'customer_id', 'customers',
       count(*) FILTER (WHERE customer_id IS NOT NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)),
       count(*) FILTER (WHERE customer_id IS NULL)
FROM h
UNION ALL
SELECT 'order_updates', 'order_id', 'order_headers',
       count(*) FILTER (WHERE order_id IS NOT NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
       count(*) FILTER (WHERE order_id IS NULL)
FROM u
