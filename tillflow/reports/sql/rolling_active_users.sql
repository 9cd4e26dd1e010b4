WITH active AS (
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM $stored_events
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM active
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
