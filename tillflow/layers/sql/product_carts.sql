SELECT product_id, count(*) AS total_cart_adds, sum(quantity)::BIGINT AS total_units_carted
FROM cart_events GROUP BY ALL
