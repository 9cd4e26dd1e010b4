SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, grouping(category) = 1 AS all_categories, category,
    count(DISTINCT user_id) FILTER (table_name = 'page_views') AS users_who_viewed,
    count(DISTINCT user_id) FILTER (table_name = 'cart_events') AS users_who_carted,
    count(DISTINCT user_id) FILTER (table_name = 'order_events') AS users_who_ordered,
    round(sum(if(NOT is_failed, total_amount, 0)), 4) AS revenue,
    ((20000 * users_who_ordered + users_who_viewed) // nullif(2 * users_who_viewed, 0)) / 100 AS view_to_order_rate
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM $stored_events)
GROUP BY grain, period_start, ROLLUP (category)
