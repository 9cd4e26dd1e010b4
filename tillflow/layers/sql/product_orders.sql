SELECT product_id, count(*) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS total_revenue,
    round(sum(total_amount), 4) / count(*) AS avg_order_value
FROM order_events GROUP BY ALL
