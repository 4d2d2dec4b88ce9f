SELECT order_id, count(*) AS row_count FROM raw_billing GROUP BY ALL HAVING row_count >= 2
