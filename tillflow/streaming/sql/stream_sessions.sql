WITH opened AS (
    SELECT *, coalesce(
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            + INTERVAL 30 MINUTE,
        true) AS opens
    FROM page_views
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_number
    FROM opened
)
SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS views, count(DISTINCT product_id) AS products
FROM numbered
GROUP BY user_id, session_number
