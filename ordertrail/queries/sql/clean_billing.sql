-- The least raw line of each order id.
SELECT order_id, status, month::DATE AS reference_month, order_date::DATE AS order_date,
       ctry_delivery.trim(' ').upper() AS ctry_delivery,
       * EXCLUDE (order_id, status, month, order_date, ctry_delivery, loaded_at)
FROM (SELECT unnest(min(r)) FROM raw_billing r GROUP BY order_id)
