WITH RECURSIVE contents AS (
    SELECT DISTINCT user_id, timezone('UTC', event_timestamp)::DATE AS day, product_id
    FROM cart_events WHERE product_id IS NOT NULL
), subsets AS (
    SELECT user_id, day, [product_id] AS product_ids FROM contents
    UNION ALL
    SELECT user_id, day, list_append(product_ids, product_id)
    FROM subsets JOIN contents USING (user_id, day)
    WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
), counted AS (
    SELECT product_ids, count(*) AS baskets, (SELECT count(DISTINCT (user_id, day)) FROM contents) AS all_baskets
    FROM subsets GROUP BY product_ids
)
SELECT product_ids, len(product_ids)::INT AS set_size, baskets, baskets / all_baskets AS support
FROM counted
WHERE baskets >= 2 AND 10000 * baskets >= all_baskets
