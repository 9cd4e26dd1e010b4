SELECT event_id, order_id, user_id, product_id, product_name, category, quantity, price, total_amount,
    payment_method, status, is_failed, event_timestamp, kafka_timestamp, ingested_at, merge_action
FROM $merged_events
WHERE table_name = 'order_events'
