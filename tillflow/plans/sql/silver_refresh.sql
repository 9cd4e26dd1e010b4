SELECT table_name,
    count(*) FILTER (merge_action != 'inserted') AS rows_before,
    count(*) FILTER (merge_action = 'updated') AS rows_updated,
    count(*) FILTER (merge_action = 'inserted') AS rows_inserted,
    count(merge_action) AS rows_after,
    if(table_name = 'page_views', NULL, round(sum(coalesce(line_total, total_amount, 0)), 4)) AS amount_after
FROM (VALUES ('page_views'), ('cart_events'), ('order_events')) AS names (table_name)
LEFT JOIN $merged_events USING (table_name)
GROUP BY table_name
