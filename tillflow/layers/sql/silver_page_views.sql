SELECT event_id, user_id, session_id, product_id, product_name, category,
    event_timestamp, kafka_timestamp, ingested_at
FROM $clean_events
WHERE event_type = 'page_view'
