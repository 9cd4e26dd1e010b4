SELECT * EXCLUDE (event_timestamp, kafka_timestamp, ingested_at, processed_at),
    event_timestamp AS added_at, timezone('UTC', event_timestamp)::DATE AS cart_date
FROM cart_events
