-- The customer extract with exact repeated rows collapsed.
SELECT DISTINCT * FROM customers
