SELECT * EXCLUDE (event_timestamp, kafka_timestamp, ingested_at, processed_at),
    event_timestamp AS viewed_at, timezone('UTC', event_timestamp)::DATE AS view_date
FROM page_views
