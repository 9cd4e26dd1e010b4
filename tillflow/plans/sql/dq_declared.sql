WITH products AS $product_performance
SELECT *, failures > 0 AS should_warn, failures > 0 AND severity = 'error' AS should_error
FROM (
    SELECT check_name, 'error' AS severity, failures FROM $dq_suite
    UNION ALL
    SELECT 'not_null_stg_orders_payment_method', 'error', count(*) - count(payment_method) FROM order_events
    UNION ALL
    SELECT 'accepted_values_stg_orders_status', 'warn', count(DISTINCT status)
    FROM order_events WHERE status NOT IN ('success', 'failed')
    UNION ALL
    SELECT 'unique_dim_product_performance_product_id', 'warn', count(*)
    FROM (SELECT 1 FROM products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL
    SELECT 'relationships_fct_orders_product_id', 'warn', count(product_id)
    FROM order_events ANTI JOIN products USING (product_id)
)
