-- The rows of all three silver tables.
SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date
FROM (
    SELECT 'page_views' AS table_name, * FROM page_views
    UNION ALL BY NAME SELECT 'cart_events' AS table_name, * FROM cart_events
    UNION ALL BY NAME SELECT 'order_events' AS table_name, * FROM order_events
)
