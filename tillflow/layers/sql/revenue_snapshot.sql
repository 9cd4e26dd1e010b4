SELECT coalesce(round(sum(total_amount), 2), 0) AS revenue FROM $silver_orders WHERE NOT is_failed
