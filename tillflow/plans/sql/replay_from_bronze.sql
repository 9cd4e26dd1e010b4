WITH page_views AS $silver_page_views, cart_events AS $silver_cart_events, order_events AS $silver_orders
SELECT * FROM $product_performance
