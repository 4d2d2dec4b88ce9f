-- uses: event_payloads
SELECT user_id, event_time, loaded_at, event_value, parse_error
FROM event_payloads WHERE parse_error IS NOT NULL
