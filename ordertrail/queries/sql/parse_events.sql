-- uses: event_payloads
SELECT * EXCLUDE (raw, loaded_at) FROM event_payloads
