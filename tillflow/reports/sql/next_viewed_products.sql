SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id))::INT AS position,
    next_product_id, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM $product_moves
GROUP BY product_id, next_product_id
QUALIFY position <= 5
