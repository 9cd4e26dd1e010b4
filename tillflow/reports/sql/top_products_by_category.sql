WITH sales AS (
    SELECT date_trunc('week', timezone('UTC', event_timestamp)::DATE)::DATE AS week_start, category, product_id,
        count(*) AS orders, round(sum(total_amount), 2) AS revenue
    FROM order_events
    WHERE NOT is_failed AND product_id IS NOT NULL AND isfinite(total_amount)
    GROUP BY ALL
), charts AS (
    SELECT *,
        (row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id))::INT AS position,
        round(sum(revenue) OVER (PARTITION BY week_start, category), 2) AS total
    FROM sales
)
SELECT this.week_start, this.category, this.position, this.product_id, this.orders, this.revenue,
    if(this.total >= 0.01, this.revenue / this.total, NULL) AS share, earlier.position AS previous_position
FROM charts this
LEFT JOIN charts earlier ON earlier.week_start = this.week_start - 7
    AND earlier.category IS NOT DISTINCT FROM this.category AND earlier.product_id = this.product_id
WHERE this.position <= 5
