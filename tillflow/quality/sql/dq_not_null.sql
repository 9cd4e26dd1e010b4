SELECT 'event_id' AS column_name, "partition", "offset", kafka_timestamp FROM bronze_events WHERE event_id IS NULL
UNION ALL
SELECT 'user_id', "partition", "offset", kafka_timestamp FROM bronze_events WHERE user_id IS NULL
UNION ALL
SELECT 'event_type', "partition", "offset", kafka_timestamp FROM bronze_events WHERE event_type IS NULL
UNION ALL
SELECT 'event_timestamp', "partition", "offset", kafka_timestamp FROM bronze_events WHERE event_timestamp IS NULL
