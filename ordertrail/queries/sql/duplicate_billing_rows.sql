SELECT * FROM raw_billing
QUALIFY count(order_id) OVER (PARTITION BY order_id) >= 2
ORDER BY order_id
