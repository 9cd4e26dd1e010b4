SELECT f.event_id, f.user_id, f.total_amount, p.event_id IS NOT NULL AS recovered, p.event_id AS recovery_event_id,
    (epoch_us(p.event_timestamp) - epoch_us(f.event_timestamp)) / 1e6 AS seconds_to_recovery,
    if(recovered, p.payment_method IS DISTINCT FROM f.payment_method, NULL) AS method_changed
FROM order_events f
LEFT JOIN order_events p ON NOT p.is_failed AND p.user_id = f.user_id AND p.product_id = f.product_id
    AND p.event_timestamp > f.event_timestamp AND p.event_timestamp <= f.event_timestamp + INTERVAL 24 HOUR
WHERE f.is_failed
QUALIFY row_number() OVER (PARTITION BY f.event_id ORDER BY p.event_timestamp, p.event_id) = 1
