SELECT timezone('UTC', event_timestamp)::DATE AS event_date, count(DISTINCT user_id) AS users_who_carted
FROM cart_events GROUP BY ALL
