SELECT table_name, event_id, user_id, product_id, quantity, total_amount, event_timestamp, kafka_timestamp
FROM $derived_events
