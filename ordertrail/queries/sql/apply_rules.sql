-- uses: validated_events
SELECT * EXCLUDE (raw, loaded_at, is_valid, is_clean) FROM validated_events
