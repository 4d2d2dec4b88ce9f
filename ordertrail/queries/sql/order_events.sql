-- uses: validated_events
SELECT *, if(af_order_id IS NULL, 1, count(*) OVER (PARTITION BY af_order_id ORDER BY event_id))
              AS order_event_seq
FROM (
    SELECT row_number() OVER sent AS event_id, * EXCLUDE (raw, loaded_at)
    FROM validated_events
    WINDOW sent AS (ORDER BY event_time, user_id, af_order_id, raw)
)
