SELECT order_date, round(sum(revenue), 4) AS revenue, count(*) AS total_orders,
    count(*) FILTER (NOT is_failed) AS successful_orders, count(DISTINCT user_id) AS users_who_ordered
FROM $fct_orders
GROUP BY order_date
