WITH changes AS (
    SELECT *, {'name': product_name, 'category': category, 'price': price} AS offer,
        offer IS DISTINCT FROM lag(offer) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id) AS opens
    FROM cart_events
    WHERE product_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id) AS version
    FROM changes
)
SELECT product_id, version, product_name, category, price, min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
    count(*) AS cart_adds, sum(quantity)::BIGINT AS units
FROM numbered
GROUP BY product_id, version, product_name, category, price
