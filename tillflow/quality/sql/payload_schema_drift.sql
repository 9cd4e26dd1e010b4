WITH entries AS (SELECT kafka_timestamp, payload, unnest(json_keys(payload)) AS field_name FROM $message_objects)
SELECT field_name,
    CASE json_type(payload, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type,
    count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    field_name IN (
        'event_type', 'event_id', 'user_id', 'timestamp', 'product_id', 'product_name', 'category',
        'session_id', 'quantity', 'price', 'order_id', 'total_amount', 'payment_method', 'status'
    ) AS in_schema
FROM entries
GROUP BY ALL
