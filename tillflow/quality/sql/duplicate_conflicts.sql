WITH copies AS (
    SELECT event_id, "partition", "offset", kafka_timestamp, to_json(struct_pack(
        category, event_timestamp, event_type, order_id, payment_method, price, product_id,
        product_name, quantity, session_id, status, total_amount, user_id
    )) AS content
    FROM bronze_events
    WHERE event_id IS NOT NULL
), differing AS (
    SELECT event_id, field
    FROM (SELECT *, unnest(json_keys(content)) AS field FROM copies)
    GROUP BY ALL
    HAVING count(DISTINCT (content -> field)::VARCHAR) > 1
)
SELECT event_id, count(DISTINCT ("partition", "offset")) AS deliveries, count(DISTINCT content) AS versions,
    string_agg(DISTINCT field, ',' ORDER BY field) AS differing_fields,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM copies JOIN differing USING (event_id)
GROUP BY event_id
