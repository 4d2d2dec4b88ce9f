-- uses: parse_events
SELECT 'raw_installs' AS table_name, unnest(['user_id', 'site_id']) AS key_column,
       count(*) AS row_count,
       unnest([count(DISTINCT user_id), count(DISTINCT site_id)]) AS distinct_values
FROM raw_installs
UNION ALL
SELECT 'raw_billing', unnest(['order_id', 'user_id']), count(*),
       unnest([count(DISTINCT order_id), count(DISTINCT user_id)])
FROM raw_billing
UNION ALL
SELECT 'raw_events', unnest(['user_id', 'customer_user_id', 'site_id', 'af_order_id']), count(*),
       unnest([count(DISTINCT user_id), count(DISTINCT customer_user_id), count(DISTINCT site_id),
               count(DISTINCT af_order_id)])
FROM parse_events
