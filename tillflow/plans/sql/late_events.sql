WITH earlier AS $stored_events, later AS $merged_events,
touched AS (
    SELECT event_date FROM later WHERE merge_action != 'kept'
    UNION
    SELECT earlier.event_date FROM earlier JOIN later USING (table_name, event_id) WHERE merge_action = 'updated'
), states AS (
    SELECT *, false AS merged FROM earlier UNION ALL BY NAME SELECT *, true AS merged FROM later
)
SELECT event_date,
    count(*) FILTER (merge_action = 'inserted') AS late_rows,
    count(DISTINCT user_id) FILTER (table_name = 'page_views' AND NOT merged) AS viewers_before,
    count(DISTINCT user_id) FILTER (table_name = 'page_views' AND merged) AS viewers_after,
    count(*) FILTER (table_name = 'order_events' AND NOT merged) AS orders_before,
    count(*) FILTER (table_name = 'order_events' AND merged) AS orders_after,
    round(sum(if(NOT is_failed AND NOT merged, total_amount, 0)), 4) AS revenue_before,
    round(sum(if(NOT is_failed AND merged, total_amount, 0)), 4) AS revenue_after
FROM states SEMI JOIN touched USING (event_date)
WHERE event_date <= (SELECT max(event_date) FROM earlier WHERE table_name = 'page_views')
GROUP BY event_date
