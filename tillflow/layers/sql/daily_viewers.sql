SELECT timezone('UTC', event_timestamp)::DATE AS event_date, count(DISTINCT user_id) AS users_who_viewed
FROM page_views GROUP BY ALL
