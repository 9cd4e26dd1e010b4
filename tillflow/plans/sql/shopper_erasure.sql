WITH owned AS (
    SELECT relation, kafka_timestamp, user_id,
        nullif(translate(user_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS shopper
    FROM (
        SELECT 'bronze_events' AS relation, user_id, kafka_timestamp FROM bronze_events
        UNION ALL SELECT table_name, user_id, kafka_timestamp FROM $stored_events
    )
), judged AS (
    SELECT *, shopper IS NOT NULL
        AND max(kafka_timestamp) OVER (PARTITION BY shopper) < max(kafka_timestamp) OVER () - INTERVAL 720 HOURS AS erased
    FROM owned
), gone AS (SELECT DISTINCT user_id FROM judged WHERE erased),
views AS (FROM page_views ANTI JOIN gone USING (user_id)),
carts AS (FROM cart_events ANTI JOIN gone USING (user_id)),
orders AS (FROM order_events ANTI JOIN gone USING (user_id)),
later AS (
    WITH page_views AS (FROM views), cart_events AS (FROM carts), order_events AS (FROM orders) FROM $gold_materialize
)
SELECT relation, count(erased) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT shopper) FILTER (erased) AS shoppers_erased, NULL::DOUBLE AS revenue_after
FROM (VALUES ('bronze_events'), ('page_views'), ('cart_events'), ('order_events')) AS names (relation)
LEFT JOIN judged USING (relation)
GROUP BY relation
UNION ALL
SELECT relation, earlier.row_count, later.row_count, NULL, later.revenue
FROM $gold_materialize AS earlier JOIN later USING (relation, kind)
WHERE kind = 'table'
