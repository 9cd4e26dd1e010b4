SELECT product_id,
    first(product_name ORDER BY product_name IS NULL, event_timestamp DESC, product_name DESC) AS product_name,
    first(category ORDER BY category IS NULL, event_timestamp DESC, category DESC) AS category,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    count(*) FILTER (table_name = 'page_views') AS views,
    count(*) FILTER (table_name = 'cart_events') AS cart_adds,
    count(*) FILTER (NOT is_failed) AS paid_orders, round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue,
    ((20000 * paid_orders + views) // nullif(2 * views, 0)) / 100 AS paid_conversion_rate
FROM $stored_events
WHERE product_id IS NOT NULL
GROUP BY product_id
