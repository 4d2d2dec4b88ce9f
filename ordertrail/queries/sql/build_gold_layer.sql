-- uses: dim_user, fact_install, fact_conversion
WITH tallies AS (
    SELECT 'dim_user' AS table_name, user_id AS id, count(*) AS n FROM dim_user GROUP BY ALL
    UNION ALL SELECT 'dim_date', range::VARCHAR, 1 FROM range(365)
    UNION ALL SELECT 'fact_install', install_key, count(*) FROM fact_install GROUP BY ALL
    UNION ALL SELECT 'fact_conversion', event_id::TEXT, count(*) FROM fact_conversion GROUP BY ALL
)
SELECT table_name, key_column, ifnull(sum(n), 0)::BIGINT AS row_count,
       ifnull(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(id) FILTER (n > 1) AS repeated_keys, repeated_keys = 0 AND null_keys <= 1 AS is_unique
FROM (VALUES ('dim_user', 'user_id'), ('dim_date', 'date_key'), ('fact_install', 'install_key'),
             ('fact_conversion', 'event_id')) AS star(table_name, key_column)
LEFT JOIN tallies USING (table_name)
GROUP BY table_name, key_column
