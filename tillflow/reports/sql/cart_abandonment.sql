WITH outcomes AS (
    SELECT *, CASE
        WHEN EXISTS (
            FROM order_events o
            WHERE NOT o.is_failed AND o.user_id = c.user_id AND o.product_id = c.product_id
                AND o.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 24 HOUR
        ) THEN 'converted'
        WHEN event_timestamp + INTERVAL 24 HOUR
            > (SELECT max(event_timestamp) FROM $stored_events WHERE table_name != 'page_views') THEN 'pending'
        ELSE 'abandoned'
    END AS outcome
    FROM cart_events c
)
SELECT product_id, count(*) AS carts,
    count(*) FILTER (outcome = 'converted') AS converted,
    count(*) FILTER (outcome = 'pending') AS pending,
    count(*) FILTER (outcome = 'abandoned') AS abandoned,
    round(sum(if(outcome = 'abandoned', line_total, 0)), 4) AS abandoned_value,
    ((20000 * abandoned + (abandoned + converted)) // nullif(2 * (abandoned + converted), 0)) / 100 AS abandonment_rate
FROM outcomes
GROUP BY product_id
