-- One profile row per registered customer with order counts, dates, revenue and favourite category.
WITH c AS (SELECT DISTINCT * FROM customers),
     ha AS (SELECT DISTINCT * FROM order_headers),
     s AS (SELECT customer_id,
                  count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
                  count(*) FILTER (WHERE status = 'Returned') AS returned_orders,
                  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
                  min(order_date) FILTER (WHERE status = 'Delivered') AS first_order_date,
                  max(order_date) FILTER (WHERE status = 'Delivered') AS last_order_date
           FROM ha WHERE customer_id IS NOT NULL GROUP BY customer_id),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN ha USING (order_id) WHERE status = 'Delivered'),
     pc AS (SELECT customer_id, category, sum(line_total) AS rev
            FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id, category),
     rv AS (SELECT customer_id, sum(rev) AS lifetime FROM pc GROUP BY customer_id),
     fav AS (SELECT customer_id, category AS top_category
             FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rev DESC, category) AS rn
                   FROM pc WHERE category IS NOT NULL AND rev IS NOT NULL)
             WHERE rn = 1)
SELECT c.customer_id, c.city, c.age, c.gender,
       coalesce(s.delivered_orders, 0) AS delivered_orders,
       coalesce(s.returned_orders, 0) AS returned_orders,
       coalesce(s.cancelled_orders, 0) AS cancelled_orders,
       s.first_order_date, s.last_order_date,
       strftime(s.first_order_date, '%Y-%m') AS cohort_month,
       coalesce(rv.lifetime, 0)::DOUBLE AS lifetime_revenue,
       fav.top_category
FROM c
LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN rv ON c.customer_id = rv.customer_id
LEFT JOIN fav ON c.customer_id = fav.customer_id
