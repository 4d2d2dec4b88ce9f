SELECT 'raw_installs' AS table_name, count(*) AS row_count, 18 AS column_count,
       count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded_at
FROM raw_installs
UNION ALL
SELECT 'raw_events', count(*), 21, count(DISTINCT loaded_at), max(loaded_at) FROM raw_events
UNION ALL
SELECT 'raw_billing', count(*), 12, count(DISTINCT loaded_at), max(loaded_at) FROM raw_billing
