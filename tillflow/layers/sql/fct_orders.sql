SELECT * EXCLUDE (event_id, ordered_at, order_date),
    if(is_failed, 0, total_amount) AS revenue, (NOT is_failed)::INT AS successful_order_flag,
    ordered_at, order_date
FROM $stg_orders
