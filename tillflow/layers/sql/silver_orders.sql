SELECT event_id, order_id, user_id, product_id, product_name, category, quantity, price, total_amount,
    payment_method, status, status IS NOT DISTINCT FROM 'failed' AS is_failed,
    event_timestamp, kafka_timestamp, ingested_at
FROM $clean_events
WHERE event_type = 'order_placed' AND order_id IS NOT NULL AND total_amount IS NOT NULL
