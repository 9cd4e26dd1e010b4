WITH events AS $stored_events,
users AS (
    SELECT min(event_date) FILTER (NOT is_failed) - min(event_date) AS bought_after,
        (SELECT max(event_date) FROM events) - min(event_date) AS watched
    FROM events
    GROUP BY user_id
), waiting AS (
    SELECT bought_after, unnest(generate_series(0, coalesce(bought_after, watched)))::INT AS days_since_first_seen
    FROM users
), days AS (
    SELECT days_since_first_seen, count(*) AS still_waiting,
        count(*) FILTER (bought_after = days_since_first_seen) AS first_purchases
    FROM waiting
    GROUP BY days_since_first_seen
)
SELECT *, 1 - product(1 - first_purchases / still_waiting) OVER (ORDER BY days_since_first_seen) AS bought_share
FROM days
WHERE first_purchases > 0
