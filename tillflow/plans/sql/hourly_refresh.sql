WITH merged AS $merged_events
SELECT * FROM (
    WITH page_views AS (SELECT * FROM merged WHERE table_name = 'page_views'),
        cart_events AS (SELECT * FROM merged WHERE table_name = 'cart_events'),
        order_events AS (SELECT * FROM merged WHERE table_name = 'order_events')
    SELECT 'silver' AS stage, 'page_views' AS item, count(*) AS n, true AS ok FROM page_views
    UNION ALL SELECT 'silver', 'cart_events', count(*), true FROM cart_events
    UNION ALL SELECT 'silver', 'order_events', count(*), true FROM order_events
    UNION ALL SELECT 'gold', 'fct_orders', count(*), true FROM order_events
    UNION ALL SELECT 'gold', 'fct_conversion_funnel', count(DISTINCT event_date), true FROM page_views
    UNION ALL SELECT 'gold', 'dim_product_performance', count(*), true FROM $product_views
    UNION ALL SELECT 'check', check_name, failures, failures = 0 FROM $dq_suite
)
