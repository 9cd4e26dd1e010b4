WITH bronze_events AS $ingested_events, kept AS (
    SELECT "partition", "offset", table_name AS silver_table
    FROM (SELECT event_id, "partition", "offset" FROM $clean_events) JOIN $derived_events USING (event_id)
)
SELECT unnest(['orc', 'json']) AS sink_format, "partition", "offset", kafka_timestamp, event_id, event_timestamp,
    quantity, total_amount, raw_json, silver_table
FROM bronze_events LEFT JOIN kept USING ("partition", "offset")
