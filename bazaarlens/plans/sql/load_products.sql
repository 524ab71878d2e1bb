-- The product catalogue with exact repeated rows collapsed.
SELECT DISTINCT * FROM products
