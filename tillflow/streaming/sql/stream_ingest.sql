SELECT
    payload ->> 'event_type' AS event_type,
    payload ->> 'event_id' AS event_id,
    payload ->> 'user_id' AS user_id,
    payload ->> 'timestamp' AS "timestamp",
    payload ->> 'product_id' AS product_id,
    payload ->> 'product_name' AS product_name,
    payload ->> 'category' AS category,
    payload ->> 'session_id' AS session_id,
    if(json_type(payload, 'quantity') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(payload ->> 'quantity' AS INT), NULL) AS quantity,
    if(json_type(payload, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(payload ->> 'price' AS DOUBLE), NULL) AS price,
    payload ->> 'order_id' AS order_id,
    if(json_type(payload, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(payload ->> 'total_amount' AS DOUBLE), NULL) AS total_amount,
    payload ->> 'payment_method' AS payment_method,
    payload ->> 'status' AS status,
    kafka_timestamp, "partition", "offset",
    CASE
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMP))
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
    END AS event_timestamp,
    raw_json
FROM $message_objects
