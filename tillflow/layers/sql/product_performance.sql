SELECT viewed.*,
    coalesce(COLUMNS(['total_cart_adds', 'total_orders', 'total_units_sold', 'total_revenue', 'avg_order_value']), 0),
    ((20000 * coalesce(sold.total_orders, 0) + total_views) // nullif(2 * total_views, 0)) / 100
        AS product_conversion_rate
FROM $product_views AS viewed
LEFT JOIN $product_carts AS carted ON carted.product_id = viewed.product_id
LEFT JOIN $product_orders AS sold ON sold.product_id = viewed.product_id
