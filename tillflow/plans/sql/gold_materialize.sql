SELECT 'fct_orders' AS relation, 'table' AS kind, count(*) AS row_count, count(*) AS orders,
    coalesce(round(sum(revenue), 4), 0) AS revenue
FROM $fct_orders
UNION ALL
SELECT 'fct_conversion_funnel', 'table', count(*), coalesce(sum(total_orders), 0)::BIGINT,
    coalesce(round(sum(total_revenue), 4), 0)
FROM $conversion_funnel
UNION ALL
SELECT 'dim_product_performance', 'table', count(*), coalesce(sum(total_orders), 0)::BIGINT,
    coalesce(round(sum(total_revenue), 4), 0)
FROM $product_performance
UNION ALL SELECT 'stg_page_views', 'view', count(*), NULL, NULL FROM page_views
UNION ALL SELECT 'stg_cart_events', 'view', count(*), NULL, NULL FROM cart_events
UNION ALL SELECT 'stg_orders', 'view', count(*), NULL, NULL FROM order_events
