WITH begun AS (
    SELECT user_id, product_id, timezone('UTC', event_timestamp)::DATE AS event_date, min(event_timestamp) AS began
    FROM page_views WHERE product_id IS NOT NULL GROUP BY ALL
), with_cart AS (
    SELECT j.*, min(c.event_timestamp) AS carted_at
    FROM begun j LEFT JOIN cart_events c ON c.user_id = j.user_id AND c.product_id = j.product_id
        AND c.event_timestamp BETWEEN began AND began + INTERVAL 24 HOUR
    GROUP BY ALL
), with_orders AS (
    SELECT j.*, count(o.event_id) AS placed, count(*) FILTER (NOT o.is_failed) AS settled
    FROM with_cart j LEFT JOIN order_events o ON o.user_id = j.user_id AND o.product_id = j.product_id
        AND o.event_timestamp BETWEEN carted_at AND began + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT event_date, count(*) AS journeys, count(carted_at) AS carted, count(*) FILTER (placed > 0) AS ordered,
    count(*) FILTER (settled > 0) AS paid, ((20000 * paid + journeys) // nullif(2 * journeys, 0)) / 100 AS paid_rate
FROM with_orders
GROUP BY event_date
