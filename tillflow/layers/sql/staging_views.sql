SELECT 'stg_' || replace(table_name, 'order_events', 'orders') AS view_name,
    event_id, user_id, product_id, event_timestamp AS occurred_at, event_date
FROM $stored_events
