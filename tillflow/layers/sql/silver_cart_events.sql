SELECT event_id, user_id, product_id, product_name, category, quantity, price,
    coalesce(round(quantity * TRY_CAST(price::VARCHAR AS DECIMAL(27, 17)), 2)::VARCHAR::DOUBLE,
        round(quantity * price, 2)) AS line_total, event_timestamp, kafka_timestamp, ingested_at
FROM $clean_events
WHERE event_type = 'add_to_cart' AND quantity IS NOT NULL AND price IS NOT NULL
