SELECT product_id, product_name, category, rank() OVER (ORDER BY round(total_revenue, 2) DESC) AS revenue_rank,
    round(total_revenue, 2) AS total_revenue, total_views, total_orders, total_units_sold, product_conversion_rate
FROM $product_performance
