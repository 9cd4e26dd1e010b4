SELECT product_id, product_name, category, count(*) AS total_views, count(DISTINCT user_id) AS unique_viewers
FROM page_views GROUP BY ALL
