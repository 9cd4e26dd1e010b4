WITH opened AS (
    SELECT *, coalesce(
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            + INTERVAL 30 MINUTE,
        true) AS opens
    FROM $stored_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_number
    FROM opened
)
SELECT user_id, session_number, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) FILTER (table_name = 'page_views') AS views,
    count(*) FILTER (table_name = 'cart_events') AS carts,
    count(*) FILTER (table_name = 'order_events') AS orders,
    count(DISTINCT product_id) AS products, round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue
FROM numbered
GROUP BY user_id, session_number
