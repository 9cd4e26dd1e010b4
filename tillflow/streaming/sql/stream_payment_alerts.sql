WITH counted AS (
    SELECT *,
        count(*) FILTER (NOT is_failed) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS paid_so_far,
        count(*) FILTER (NOT is_failed) OVER (PARTITION BY user_id) AS paid_in_all
    FROM order_events
)
SELECT user_id, first(event_id ORDER BY event_timestamp, event_id) AS first_event_id,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS failures,
    round(sum(total_amount), 4) AS failed_amount, paid_so_far < paid_in_all AS resolved
FROM counted
WHERE is_failed
GROUP BY user_id, paid_so_far, paid_in_all
HAVING failures >= 3
