SELECT * EXCLUDE (event_timestamp, kafka_timestamp, ingested_at, processed_at),
    event_timestamp AS ordered_at, timezone('UTC', event_timestamp)::DATE AS order_date
FROM order_events
