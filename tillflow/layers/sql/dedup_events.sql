SELECT event_id, event_type, user_id, event_timestamp, kafka_timestamp, "partition", "offset", copies
FROM $clean_events
