WITH windowed AS (
    SELECT product_id,
        to_timestamp((floor(epoch(event_timestamp) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM page_views
    WHERE product_id IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS position,
    product_id, count(*) AS views
FROM windowed
GROUP BY window_start, product_id
QUALIFY position <= 10
