WITH loads AS (
    SELECT order_id, loaded_at, min(status) AS status
    FROM raw_billing WHERE order_id IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at)
            - row_number() OVER (PARTITION BY order_id, status ORDER BY loaded_at) AS island
    FROM loads
)
SELECT order_id, (row_number() OVER w)::INT AS version, status, min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM islands GROUP BY order_id, status, island
WINDOW w AS (PARTITION BY order_id ORDER BY min(loaded_at))
