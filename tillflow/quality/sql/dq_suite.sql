SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error
FROM (VALUES
    ('not_null_stg_orders_order_id', (SELECT count(*) - count(order_id) FROM order_events)),
    ('not_null_stg_orders_user_id', (SELECT count(*) - count(user_id) FROM order_events)),
    ('not_null_stg_orders_total_amount', (SELECT count(*) - count(total_amount) FROM order_events)),
    ('not_null_stg_page_views_event_id', (SELECT count(*) - count(event_id) FROM page_views)),
    ('not_null_stg_cart_events_event_id', (SELECT count(*) - count(event_id) FROM cart_events)),
    ('unique_stg_orders_order_id',
        (SELECT count(*) FROM (SELECT 1 FROM order_events GROUP BY order_id HAVING count(order_id) > 1))),
    ('unique_stg_page_views_event_id',
        (SELECT count(*) FROM (SELECT 1 FROM page_views GROUP BY event_id HAVING count(event_id) > 1))),
    ('unique_stg_cart_events_event_id',
        (SELECT count(*) FROM (SELECT 1 FROM cart_events GROUP BY event_id HAVING count(event_id) > 1)))
) AS checks (check_name, failures)
