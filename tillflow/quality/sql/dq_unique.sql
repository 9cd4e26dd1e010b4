SELECT table_name, unique_field, count(unique_field) AS n_records
FROM (
    SELECT 'order_events' AS table_name, order_id AS unique_field FROM order_events
    UNION ALL SELECT 'bronze_events', event_id FROM bronze_events
)
GROUP BY ALL
HAVING n_records > 1
