WITH validated AS (
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'null_event_id'
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN event_type IS NULL THEN 'null_event_type'
        WHEN event_timestamp IS NULL THEN 'null_event_timestamp'
    END AS missing
    FROM bronze_events
)
SELECT "partition", "offset", event_id, event_type, CASE
    WHEN missing IS NOT NULL THEN missing
    WHEN row_number() OVER (PARTITION BY event_id, missing ORDER BY kafka_timestamp, "partition", "offset") > 1
        THEN 'duplicate'
    WHEN event_type NOT IN ('page_view', 'add_to_cart', 'order_placed') THEN 'unknown_type'
    WHEN event_type = 'add_to_cart' AND (quantity IS NULL OR price IS NULL) THEN 'incomplete_cart'
    WHEN event_type = 'order_placed' AND (order_id IS NULL OR total_amount IS NULL) THEN 'incomplete_order'
END AS reason
FROM validated
QUALIFY reason IS NOT NULL
