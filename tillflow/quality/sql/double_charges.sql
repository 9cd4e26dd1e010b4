SELECT again.event_id, again.order_id, again.user_id, again.product_id, again.total_amount,
    earlier.event_id AS repeats_event_id,
    (epoch_us(again.event_timestamp) - epoch_us(earlier.event_timestamp)) / 1e6 AS seconds_apart,
    again.order_id = earlier.order_id AS same_order_id
FROM order_events again
JOIN order_events earlier USING (user_id, product_id, total_amount)
WHERE NOT again.is_failed AND NOT earlier.is_failed AND seconds_apart <= 60
    AND (earlier.event_timestamp, earlier.event_id) < (again.event_timestamp, again.event_id)
QUALIFY row_number() OVER (PARTITION BY again.event_id ORDER BY earlier.event_timestamp DESC, earlier.event_id DESC) = 1
