-- The rows that bronze yields for all three silver tables.
SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date
FROM (
    SELECT 'page_views' AS table_name, * FROM $silver_page_views
    UNION ALL BY NAME SELECT 'cart_events' AS table_name, * FROM $silver_cart_events
    UNION ALL BY NAME SELECT 'order_events' AS table_name, * FROM $silver_orders
)
