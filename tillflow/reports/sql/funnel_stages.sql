WITH funnel AS $conversion_funnel,
stages AS (
    SELECT 'viewed' AS stage, 1 AS stage_order, coalesce(sum(users_who_viewed), 0)::BIGINT AS user_days FROM funnel
    UNION ALL SELECT 'carted', 2, coalesce(sum(users_who_carted), 0)::BIGINT FROM funnel
    UNION ALL SELECT 'ordered', 3, coalesce(sum(users_who_ordered), 0)::BIGINT FROM funnel
)
SELECT stage, stage_order, user_days, previous - user_days AS drop_off,
    sign(drop_off) * ((20000 * abs(drop_off) + previous) // nullif(2 * previous, 0)) / 100 AS drop_off_rate
FROM (SELECT *, lag(user_days) OVER (ORDER BY stage_order) AS previous FROM stages)
