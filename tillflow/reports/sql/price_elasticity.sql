WITH weeks AS (
    SELECT product_id,
        count(*) FILTER (table_name = 'page_views') AS views,
        count(*) FILTER (table_name = 'cart_events') AS cart_adds,
        min(price) FILTER (table_name = 'cart_events' AND price > 0 AND isfinite(price)) AS price
    FROM $stored_events
    WHERE product_id IS NOT NULL
    GROUP BY product_id, date_trunc('week', event_date)
)
SELECT product_id, count(*) AS weeks, sum(cart_adds)::BIGINT AS cart_adds,
    min(price) AS lowest_price, max(price) AS highest_price,
    round(regr_slope(ln(cart_adds / views), ln(price)), 4) AS elasticity
FROM weeks
WHERE views > 0 AND price IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 3 AND lowest_price < highest_price
