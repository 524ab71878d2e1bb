-- Rows, nulls, exact distinct non-null values and repeated rows for every column of the raw tables.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, count(*) AS row_count,
       count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, count(*) AS row_count,
       count(*) - count(age) AS null_count, count(DISTINCT age) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) AS row_count,
       count(*) - count(gender) AS null_count, count(DISTINCT gender) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'preferred_channel' AS column_name, count(*) AS row_count,
       count(*) - count(preferred_channel) AS null_count, count(DISTINCT preferred_channel) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'registration_date' AS column_name, count(*) AS row_count,
       count(*) - count(registration_date) AS null_count, count(DISTINCT registration_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
       count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count,
       count(*) - count(product_name) AS null_count, count(DISTINCT product_name) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS row_count,
       count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS row_count,
       count(*) - count(price) AS null_count, count(DISTINCT price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, count(*) AS row_count,
       count(*) - count(cost_price) AS null_count, count(DISTINCT cost_price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
FROM products
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
       count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, count(*) AS row_count,
       count(*) - count(order_date) AS null_count, count(DISTINCT order_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'status' AS column_name, count(*) AS row_count,
       count(*) - count(status) AS null_count, count(DISTINCT status) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'payment_method' AS column_name, count(*) AS row_count,
       count(*) - count(payment_method) AS null_count, count(DISTINCT payment_method) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'channel' AS column_name, count(*) AS row_count,
       count(*) - count(channel) AS null_count, count(DISTINCT channel) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'city' AS column_name, count(*) AS row_count,
       count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
       count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'item_id' AS column_name, count(*) AS row_count,
       count(*) - count(item_id) AS null_count, count(DISTINCT item_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
       count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
       count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'category' AS column_name, count(*) AS row_count,
       count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
       count(*) - count(quantity) AS null_count, count(DISTINCT quantity) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) AS row_count,
       count(*) - count(unit_price) AS null_count, count(DISTINCT unit_price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'discount_pct' AS column_name, count(*) AS row_count,
       count(*) - count(discount_pct) AS null_count, count(DISTINCT discount_pct) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'sale_price' AS column_name, count(*) AS row_count,
       count(*) - count(sale_price) AS null_count, count(DISTINCT sale_price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_total' AS column_name, count(*) AS row_count,
       count(*) - count(line_total) AS null_count, count(DISTINCT line_total) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'cost_price' AS column_name, count(*) AS row_count,
       count(*) - count(cost_price) AS null_count, count(DISTINCT cost_price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'profit' AS column_name, count(*) AS row_count,
       count(*) - count(profit) AS null_count, count(DISTINCT profit) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_updates' AS table_name, 'update_id' AS column_name, count(*) AS row_count,
       count(*) - count(update_id) AS null_count, count(DISTINCT update_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS repeated_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
       count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS repeated_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'status' AS column_name, count(*) AS row_count,
       count(*) - count(status) AS null_count, count(DISTINCT status) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS repeated_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'updated_at' AS column_name, count(*) AS row_count,
       count(*) - count(updated_at) AS null_count, count(DISTINCT updated_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS repeated_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
       count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS repeated_rows
FROM order_updates
UNION ALL
SELECT 'city_tiers' AS table_name, 'city' AS column_name, count(*) AS row_count,
       count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_tiers)) AS repeated_rows
FROM city_tiers
UNION ALL
SELECT 'city_tiers' AS table_name, 'state' AS column_name, count(*) AS row_count,
       count(*) - count(state) AS null_count, count(DISTINCT state) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_tiers)) AS repeated_rows
FROM city_tiers
UNION ALL
SELECT 'city_tiers' AS table_name, 'tier' AS column_name, count(*) AS row_count,
       count(*) - count(tier) AS null_count, count(DISTINCT tier) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_tiers)) AS repeated_rows
FROM city_tiers
