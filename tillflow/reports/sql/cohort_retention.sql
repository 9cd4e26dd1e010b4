WITH weekly AS (
    SELECT *, date_trunc('week', event_date)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM $stored_events
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (NOT is_failed) AS buyers,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue,
    ((20000 * active_users + cohort_users) // nullif(2 * cohort_users, 0)) / 100 AS retention_rate
FROM weekly JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
