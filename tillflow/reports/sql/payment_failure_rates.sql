WITH daily AS (
    SELECT order_date, payment_method, count(*) AS attempts, count(*) FILTER (is_failed) AS failures,
        round(sum(if(is_failed, total_amount, 0)), 4) AS failed_amount,
        count(*) FILTER (NOT is_failed AND status IS DISTINCT FROM 'success') AS unconfirmed
    FROM $fct_orders
    GROUP BY ALL
), compared AS (
    SELECT *, sum(failures) OVER prior_week AS failed, sum(attempts) OVER prior_week AS tried
    FROM daily
    WINDOW prior_week AS (
        PARTITION BY payment_method ORDER BY order_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT * EXCLUDE (failed, tried),
    ((20000 * failures + attempts) // nullif(2 * attempts, 0)) / 100 AS failure_rate,
    ((20000 * failed + tried) // nullif(2 * tried, 0)) / 100 AS prior_week_rate
FROM compared
