SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start, category,
    count(*) AS total_orders, count(*) FILTER (is_failed) AS failed_orders,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue
FROM order_events
GROUP BY ALL
