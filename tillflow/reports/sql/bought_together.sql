WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM order_events WHERE NOT is_failed AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both,
    a.buyers AS buyers_a, b.buyers AS buyers_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift,
    count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING buyers_both >= 2
