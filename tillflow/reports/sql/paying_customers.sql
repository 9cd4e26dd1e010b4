SELECT user_id, count(*) AS orders, round(sum(total_amount), 2) AS revenue,
    min(event_timestamp) AS first_order_at, max(event_timestamp) AS last_order_at,
    ((SELECT max(timezone('UTC', event_timestamp)::DATE) FROM order_events)
        - timezone('UTC', last_order_at)::DATE)::INT AS recency_days
FROM order_events
WHERE NOT is_failed AND isfinite(total_amount)
GROUP BY user_id
