WITH delays AS (
    SELECT 'raw_installs' AS table_name, loaded_at::DATE - install_time::DATE AS delay
    FROM raw_installs
    UNION ALL SELECT 'raw_events', loaded_at::DATE - event_time::DATE FROM raw_events
    UNION ALL SELECT 'raw_billing', loaded_at::DATE - order_date::DATE FROM raw_billing
)
SELECT table_name, delay::INT AS delay_days, count(*) AS row_count,
       (SELECT avg((other.delay <= own.delay)::INT) FROM delays other
        WHERE other.table_name = own.table_name) AS cumulative_share
FROM delays own GROUP BY table_name, delay
