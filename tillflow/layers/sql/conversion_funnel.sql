SELECT event_date,
    count(DISTINCT user_id) FILTER (table_name = 'page_views') AS users_who_viewed,
    count(DISTINCT user_id) FILTER (table_name = 'cart_events') AS users_who_carted,
    count(DISTINCT user_id) FILTER (table_name = 'order_events') AS users_who_ordered,
    count(*) FILTER (table_name = 'order_events') AS total_orders,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS total_revenue,
    ((20000 * users_who_carted + users_who_viewed) // nullif(2 * users_who_viewed, 0)) / 100 AS view_to_cart_rate,
    ((20000 * users_who_ordered + users_who_viewed) // nullif(2 * users_who_viewed, 0)) / 100 AS view_to_order_rate
FROM $stored_events
GROUP BY event_date
HAVING users_who_viewed > 0
