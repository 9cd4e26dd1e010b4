WITH viewed AS $product_views, viewed_days AS $daily_viewers
SELECT *, fact_revenue * mart_rows AS mart_revenue
FROM (
    SELECT 'fct_conversion_funnel' AS mart, event_date::VARCHAR AS item,
        (SELECT count(*) FROM viewed_days WHERE event_date = sold.event_date) AS mart_rows,
        total_orders AS orders, total_revenue AS fact_revenue
    FROM $daily_orders AS sold
    UNION ALL
    SELECT 'dim_product_performance', product_id, (SELECT count(*) FROM viewed WHERE product_id = sold.product_id),
        total_orders, total_revenue
    FROM $product_orders AS sold
)
WHERE mart_rows != 1
