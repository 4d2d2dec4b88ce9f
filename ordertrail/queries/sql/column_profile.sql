WITH cells AS (
    SELECT 'raw_installs' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_installs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_events', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_billing', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_billing)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_installs', 'raw_events', 'raw_billing')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(is_text, count(*) FILTER (trim(value, ' ') NOT IN ('', value)), NULL) AS padded_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
