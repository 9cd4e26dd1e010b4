SELECT count(*) FILTER (NOT is_failed) AS successful_orders, count(*) FILTER (is_failed) AS failed_orders
FROM $silver_orders
