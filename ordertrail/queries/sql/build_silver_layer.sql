-- uses: clean_installs, clean_billing, order_events
SELECT 'installs' AS table_name, 'user_id' AS key_column, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_keys
FROM clean_installs
UNION ALL
SELECT 'billing', 'order_id', count(*), count(DISTINCT order_id) FROM clean_billing
UNION ALL
SELECT 'order_events', 'af_order_id', count(*), count(DISTINCT af_order_id) FROM order_events
