SELECT 'page_views' AS table_name, count(*) AS row_count FROM $silver_page_views
UNION ALL SELECT 'cart_events', count(*) FROM $silver_cart_events
UNION ALL SELECT 'order_events', count(*) FROM $silver_orders
