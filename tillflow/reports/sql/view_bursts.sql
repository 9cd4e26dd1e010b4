WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS pace
    FROM page_views
)
SELECT user_id, count(*) AS views, count(DISTINCT product_id) AS products, max(pace) AS peak_views,
    first(event_timestamp ORDER BY pace DESC, event_timestamp) AS peak_at,
    count(*) FILTER (pace >= 20) AS burst_views, burst_views > 0 AS suspected_crawler
FROM paced
GROUP BY user_id
