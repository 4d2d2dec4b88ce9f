SELECT order_id, status, month::DATE AS reference_month, order_date::DATE AS order_date,
       ctry_delivery.trim(' ').upper() AS ctry_delivery,
       * EXCLUDE (order_id, status, month, order_date, ctry_delivery, loaded_at)
FROM (
    SELECT unnest(first(r ORDER BY loaded_at DESC, r)), min(r.loaded_at) AS first_loaded_at,
           max(r.loaded_at) AS last_loaded_at
    FROM raw_billing r WHERE order_id IS NOT NULL GROUP BY order_id
)
