-- Each city's delivered revenue against the average city's, by cause.
WITH h AS (SELECT DISTINCT order_id, customer_id, t.city
           FROM order_headers o JOIN city_tiers t ON lower(trim(o.city, E' \t\r\n')) = lower(trim(t.city, E' \t\r\n'))
           WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     l AS (SELECT h.*, category, quantity, line_total
           FROM (SELECT DISTINCT * FROM order_items WHERE quantity > 0 AND line_total IS NOT NULL) JOIN h USING (order_id)),
     mean AS (SELECT category, sum(line_total) / sum(quantity) AS price FROM l GROUP BY category),
     c AS (SELECT l.city, count(DISTINCT customer_id) AS b, count(DISTINCT order_id) AS o, sum(quantity) AS u,
                  sum(line_total) AS r, sum(quantity * price) AS e
           FROM l JOIN mean ON l.category IS NOT DISTINCT FROM mean.category GROUP BY l.city),
     a AS (SELECT t.city, coalesce(b, 0) AS b, coalesce(o, 0) AS o, coalesce(u, 0) AS u, coalesce(r, 0)::DOUBLE AS r, coalesce(e, 0) AS e
           FROM city_tiers t LEFT JOIN c USING (city)),
     s AS (SELECT city, r, e, sum(r) OVER () / count(*) OVER () AS average,
                  coalesce(b * sum(r) OVER () / nullif(sum(b) OVER (), 0), 0) AS by_b,
                  coalesce(o * sum(r) OVER () / nullif(sum(o) OVER (), 0), 0) AS by_o,
                  coalesce(u * sum(r) OVER () / nullif(sum(u) OVER (), 0), 0) AS by_u
           FROM a)
SELECT city, r AS revenue, round(r - average, 2) AS gap, round(by_b - average, 2) AS buyers_effect,
       round(by_o - by_b, 2) AS frequency_effect, round(by_u - by_o, 2) AS basket_effect,
       round(e - by_u, 2) AS mix_effect, round(r - e, 2) AS price_effect
FROM s
