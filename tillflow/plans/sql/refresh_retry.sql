SELECT event_date,
    count(*) FILTER (table_name = 'page_views') AS views,
    count(*) FILTER (table_name = 'cart_events') AS carts,
    count(*) FILTER (table_name = 'order_events') AS orders,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue
FROM $merged_events
GROUP BY event_date
