SELECT o.event_id, o.order_id, o.is_failed, count(v.event_id) AS prior_views,
    first(v.event_id ORDER BY v.event_timestamp DESC, v.event_id DESC) AS view_event_id,
    max(v.event_timestamp) AS viewed_at,
    min(epoch_us(o.event_timestamp) - epoch_us(v.event_timestamp)) / 1e6 AS seconds_to_order
FROM order_events o
LEFT JOIN page_views v ON v.user_id = o.user_id AND v.product_id = o.product_id
    AND v.event_timestamp BETWEEN o.event_timestamp - INTERVAL 168 HOUR AND o.event_timestamp
GROUP BY ALL
