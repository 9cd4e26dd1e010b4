SELECT coalesce(round(sum(total_amount) FILTER (NOT is_failed), 2), 0) AS total_revenue,
    count(*) FILTER (NOT is_failed) AS successful_orders, count(*) FILTER (is_failed) AS failed_orders
FROM order_events
