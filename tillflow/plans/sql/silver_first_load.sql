SELECT * FROM $cleaning_summary POSITIONAL JOIN (
    SELECT
        count(*) FILTER (table_name = 'page_views') AS view_rows,
        count(*) FILTER (table_name = 'cart_events') AS cart_rows,
        count(*) FILTER (table_name = 'order_events') AS order_rows,
        count(*) FILTER (NOT is_failed) AS successful_orders,
        count(*) FILTER (is_failed) AS failed_orders,
        coalesce(round(sum(total_amount) FILTER (NOT is_failed), 2), 0) AS revenue
    FROM $derived_events
)
