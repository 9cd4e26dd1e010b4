SELECT grouping(order_month, category, payment_method)::INT AS rolled_up, order_month, category, payment_method,
    count(*) AS total_orders, count(*) FILTER (is_failed) AS failed_orders,
    count(DISTINCT user_id) FILTER (NOT is_failed) AS buyers, round(sum(revenue), 4) AS revenue,
    round(sum(total_amount), 4) / count(*) AS avg_order_value
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM $fct_orders)
GROUP BY CUBE (order_month, category, payment_method)
HAVING total_orders > 0
