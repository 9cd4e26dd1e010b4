-- Each move of a user from one product to another.
SELECT user_id, product_id, lead(product_id) OVER visit AS next_product_id
FROM page_views
WHERE product_id IS NOT NULL
WINDOW visit AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
QUALIFY next_product_id != product_id AND lead(event_timestamp) OVER visit <= event_timestamp + INTERVAL 30 MINUTE
