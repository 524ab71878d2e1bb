-- Delivered revenue of each order month as its books closed, two days after its end, and as it is now.
WITH h AS (SELECT DISTINCT order_id, order_date, status, ingested_at, last_day(order_date) + 2 AS closes
           FROM order_headers WHERE order_date IS NOT NULL),
     u AS (SELECT DISTINCT * FROM order_updates WHERE status IS NOT NULL),
     o AS (SELECT h.order_id,
                  any_value(h.order_date) AS order_date,
                  bool_or(timezone('UTC', h.ingested_at)::DATE <= h.closes) AS in_time,
                  coalesce(max_by(u.status, (u.updated_at, u.update_id)), any_value(h.status)) AS now,
                  coalesce(max_by(u.status, (u.updated_at, u.update_id))
                             FILTER (WHERE timezone('UTC', u.ingested_at)::DATE <= h.closes), any_value(h.status)) AS at_close
           FROM h LEFT JOIN u USING (order_id) GROUP BY h.order_id),
     d AS (SELECT order_id, order_date, in_time,
                  now IS NOT DISTINCT FROM 'Delivered' AS now,
                  in_time AND at_close IS NOT DISTINCT FROM 'Delivered' AS at_close
           FROM o),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT strftime(order_date, '%Y-%m') AS month,
       coalesce(sum(line_total) FILTER (WHERE at_close), 0)::DOUBLE AS reported_revenue,
       coalesce(sum(line_total) FILTER (WHERE now AND NOT in_time), 0)::DOUBLE AS late_revenue,
       coalesce(sum(line_total) FILTER (WHERE now AND in_time AND NOT at_close), 0)::DOUBLE AS added_revenue,
       coalesce(sum(line_total) FILTER (WHERE at_close AND NOT now), 0)::DOUBLE AS reversed_revenue,
       coalesce(sum(line_total) FILTER (WHERE now), 0)::DOUBLE AS current_revenue
FROM d JOIN i USING (order_id)
WHERE now OR at_close
GROUP BY 1
ORDER BY 1
