-- uses: validated_events
WITH versions(version, known_until) AS (
    VALUES ('then', TIMESTAMP '2026-05-01'), ('now', TIMESTAMP 'infinity')
), sends AS (
    SELECT * FROM versions JOIN validated_events ON loaded_at < known_until
    QUALIFY af_order_id IS NULL OR 1 = row_number()
        OVER (PARTITION BY version, af_order_id ORDER BY event_time, user_id, raw)
), lines AS (
    SELECT version, order_id AS af_order_id, min(r).status AS status
    FROM versions JOIN raw_billing r ON loaded_at < known_until GROUP BY ALL
), judged AS (
    SELECT event_time::DATE AS event_date, version = 'then' AS old, event_revenue,
           is_valid AND status = 'Approved' AS paid
    FROM sends LEFT JOIN lines USING (version, af_order_id)
)
SELECT event_date, count(*) FILTER (old) AS orders_then, count(*) FILTER (NOT old) AS orders_now,
       count(*) FILTER (old AND paid) AS approved_then,
       count(*) FILTER (NOT old AND paid) AS approved_now,
       ifnull(sum(event_revenue) FILTER (old AND paid), 0)::DECIMAL(28, 2) AS revenue_then,
       ifnull(sum(event_revenue) FILTER (NOT old AND paid), 0)::DECIMAL(28, 2) AS revenue_now,
       orders_then > 0 AND (orders_then, approved_then, revenue_then)
                        <> (orders_now, approved_now, revenue_now) AS restated
FROM judged GROUP BY event_date
