SELECT c.event_id, c.user_id, c.product_id, c.line_total, c.event_timestamp + INTERVAL 60 MINUTE AS due_at,
    count(o.event_id) AS failed_attempts
FROM cart_events c
LEFT JOIN order_events o ON o.user_id = c.user_id AND o.product_id = c.product_id
    AND o.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 60 MINUTE
GROUP BY ALL
HAVING count(*) FILTER (NOT o.is_failed) = 0
