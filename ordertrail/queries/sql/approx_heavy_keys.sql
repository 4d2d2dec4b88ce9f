-- uses: parse_events
SELECT key_column, key_value, count(*) AS rows_estimate,
       (SELECT count(*) FROM raw_events) AS total_rows
FROM parse_events UNPIVOT (key_value FOR key_column IN (user_id, site_id, af_order_id))
GROUP BY key_column, key_value
HAVING count(*) * 500 >= (SELECT count(*) FROM raw_events)
