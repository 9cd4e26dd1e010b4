WITH RECURSIVE arrivals AS (
    SELECT event_type, timezone('UTC', kafka_timestamp) AS arrived, arrived::DATE AS arrival_date FROM bronze_events
), span AS (
    SELECT min(arrival_date) AS first_day, max(arrival_date) AS last_day, max(arrived)::TIME AS elapsed FROM arrivals
), grid AS (
    SELECT event_type, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS arrival_date
    FROM (VALUES ('page_view'), ('add_to_cart'), ('order_placed')) AS types (event_type), span
), days AS (
    SELECT grid.*, count(arrived) AS deliveries, count(*) FILTER (arrived::TIME <= elapsed) AS early
    FROM grid LEFT JOIN arrivals USING (event_type, arrival_date), span
    GROUP BY ALL
), judged (event_type, arrival_date, deliveries, usual, outage, healthy) AS (
    SELECT event_type, arrival_date, deliveries, NULL::DOUBLE, false, [[deliveries, early]]
    FROM days, span WHERE arrival_date = first_day
    UNION ALL
    SELECT event_type, arrival_date, deliveries,
        if(len(counts) > 1, counts[(len(counts) + 1) // 2], NULL)::DOUBLE AS middle,
        coalesce(middle >= 10 AND 100 * deliveries < 20 * middle, false) AS is_out,
        if(is_out, healthy, ([[deliveries, early]] || healthy)[:7])
    FROM (
        SELECT days.*, healthy, list_sort([day[if(days.arrival_date = last_day, 2, 1)] FOR day IN healthy]) AS counts
        FROM judged, days, span
        WHERE days.event_type = judged.event_type AND days.arrival_date = judged.arrival_date + 1
    )
)
SELECT * EXCLUDE (healthy) FROM judged
