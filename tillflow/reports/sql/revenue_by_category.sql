SELECT category, round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue FROM order_events GROUP BY category
