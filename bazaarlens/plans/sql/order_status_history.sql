-- Every status an order has held, from the header's on, with the time it was valid.
WITH h AS (SELECT DISTINCT order_id, status FROM order_headers),
     u AS (SELECT order_id, updated_at, max_by(status, update_id) AS status
           FROM (SELECT DISTINCT * FROM order_updates WHERE status IS NOT NULL)
           WHERE order_id IN (SELECT order_id FROM h)
           GROUP BY order_id, updated_at),
     held AS (SELECT order_id, NULL::TIMESTAMPTZ AS valid_from, status FROM h
              UNION ALL SELECT order_id, updated_at, status FROM u),
     seen AS (SELECT *, lag(status) OVER w AS before, row_number() OVER w AS n
              FROM held WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)),
     opened AS (SELECT * FROM seen WHERE n = 1 OR status IS DISTINCT FROM before)
SELECT order_id,
       row_number() OVER w::INTEGER AS status_no,
       status,
       valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM opened
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
