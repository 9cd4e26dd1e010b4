WITH RECURSIVE linked AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM $bought_together
    WHERE 20 * buyers_both >= buyers_a + buyers_b - buyers_both
), reached AS (
    SELECT product_id, product_id AS member FROM order_events WHERE NOT is_failed AND product_id IS NOT NULL
    UNION
    SELECT reached.product_id, other FROM reached JOIN linked ON linked.product_id = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE product_id = reached.product_id) AS links
FROM reached
GROUP BY product_id
