WITH fact AS $fct_orders,
grid AS (
    SELECT category, unnest(
        (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM fact)
    )::DATE AS order_date
    FROM (SELECT DISTINCT category FROM fact)
), daily AS (
    SELECT grid.*, round(sum(if(isfinite(revenue), revenue, 0)), 2) AS revenue
    FROM grid LEFT JOIN fact ON fact.order_date = grid.order_date AND fact.category IS NOT DISTINCT FROM grid.category
    GROUP BY ALL
), recent AS (
    SELECT *,
        list(revenue) OVER (PARTITION BY category ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
            AS history
    FROM daily
)
SELECT category, order_date, revenue,
    if(len(history) = 14, list_avg(history), NULL) AS baseline,
    if(len(history) = 14, list_stddev_samp(history), NULL) AS spread,
    CASE
        WHEN baseline IS NULL OR list_min(history) = list_max(history) THEN 'unknown'
        WHEN revenue > baseline + 2 * spread THEN 'high'
        WHEN revenue < baseline - 2 * spread THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM recent
