WITH judged AS (
    SELECT *, event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
        AND event_timestamp IS NOT NULL AS is_valid
    FROM bronze_events
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', kafka_timestamp))) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (NOT is_valid) AS invalid,
    count(*) FILTER (is_valid AND event_type NOT IN ('page_view', 'add_to_cart', 'order_placed')) AS unknown_type,
    count(*) FILTER (is_valid AND (
        event_type = 'add_to_cart' AND (quantity IS NULL OR price IS NULL)
        OR event_type = 'order_placed' AND (order_id IS NULL OR total_amount IS NULL)
    )) AS incomplete,
    count(*) FILTER (is_valid AND kafka_timestamp > event_timestamp + INTERVAL 1 HOUR) AS late,
    10 * (invalid + unknown_type + incomplete) > deliveries AS alert
FROM judged
GROUP BY hour_start
