SELECT member.key AS payload_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (
    SELECT event_time, if(json_valid(event_value), event_value, NULL) AS payload FROM raw_events
), json_each(payload) AS member
WHERE json_type(payload) = 'OBJECT'
GROUP BY ALL
