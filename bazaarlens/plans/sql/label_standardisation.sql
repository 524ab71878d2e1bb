-- Every spelling of each label with the most frequent text among those equal but for case and outer white space.
WITH s AS (SELECT kind, spelling, count(*) AS row_count
           FROM (SELECT 'city' AS kind, city AS spelling FROM (SELECT DISTINCT * FROM customers)
                 UNION ALL SELECT 'city', city FROM (SELECT DISTINCT * FROM order_headers)
                 UNION ALL SELECT 'category', category FROM (SELECT DISTINCT * FROM products)
                 UNION ALL SELECT 'category', category FROM (SELECT DISTINCT * FROM order_items)
                 UNION ALL SELECT 'status', status FROM (SELECT DISTINCT * FROM order_headers)
                 UNION ALL SELECT 'status', status FROM (SELECT DISTINCT * FROM order_updates)
                 UNION ALL SELECT 'channel', preferred_channel FROM (SELECT DISTINCT * FROM customers)
                 UNION ALL SELECT 'channel', channel FROM (SELECT DISTINCT * FROM order_headers)
                 UNION ALL SELECT 'payment_method', payment_method FROM (SELECT DISTINCT * FROM order_headers))
           WHERE spelling IS NOT NULL
           GROUP BY ALL),
     t AS (SELECT *, trim(spelling, E' \t\n\r') AS text FROM s),
     r AS (SELECT kind, text, kind = 'city' AND text IN (SELECT city FROM city_tiers) AS listed, sum(row_count) AS n
           FROM t GROUP BY ALL),
     b AS (SELECT kind, lower(text) AS same, first(text ORDER BY listed DESC, n DESC, text) AS standard FROM r GROUP BY ALL)
SELECT t.kind, spelling, standard, row_count
FROM t JOIN b ON b.kind = t.kind AND b.same = lower(t.text)
