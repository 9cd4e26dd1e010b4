SELECT * FROM bronze_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
