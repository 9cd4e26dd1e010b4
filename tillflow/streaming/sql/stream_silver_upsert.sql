WITH bronze_events AS $ingested_events
SELECT * EXCLUDE (product_name, category, price, ingested_at, merge_action), merge_action != 'kept' AS from_stream
FROM $silver_upsert
