-- uses: fact_install, linked_conversions
WITH tests AS (
    SELECT 'install_date' AS link, install_time IS NULL AS absent,
           install_date_key IS NOT NULL AS found
    FROM fact_install
    UNION ALL
    SELECT unnest(['order_install', 'order_billing', 'event_date', 'order_date']),
           unnest([user_id IS NULL, af_order_id IS NULL, event_time IS NULL,
                   crm_order_date IS NULL]),
           unnest([install_key IS NOT NULL, is_billed, event_date_key IS NOT NULL,
                   order_date_key IS NOT NULL])
    FROM linked_conversions
)
SELECT link, count(found) AS row_count, count(*) FILTER (found) AS resolved,
       count(*) FILTER (absent) AS no_source,
       count(*) FILTER (NOT found AND NOT absent) AS unresolved
FROM unnest(['install_date', 'order_install', 'order_billing', 'event_date', 'order_date'])
    AS links(link)
LEFT JOIN tests USING (link)
GROUP BY link
