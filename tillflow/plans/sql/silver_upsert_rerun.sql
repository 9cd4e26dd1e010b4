SELECT table_name, count(event_id) AS rows_before, rows_before AS rows_updated, 0::BIGINT AS rows_inserted,
    rows_before AS rows_after,
    if(table_name = 'page_views', NULL, round(sum(coalesce(line_total, total_amount, 0)), 4)) AS amount_after
FROM (VALUES ('page_views'), ('cart_events'), ('order_events')) AS names (table_name)
LEFT JOIN $derived_events USING (table_name)
GROUP BY table_name
