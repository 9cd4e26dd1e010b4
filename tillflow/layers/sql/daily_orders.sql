SELECT timezone('UTC', event_timestamp)::DATE AS event_date, count(DISTINCT user_id) AS users_who_ordered,
    count(*) AS total_orders, round(sum(if(NOT is_failed, total_amount, 0)), 4) AS total_revenue
FROM order_events GROUP BY ALL
