SELECT
    (SELECT count(*) FROM bronze_events) AS bronze_rows,
    count(*) AS cleaned_rows,
    (SELECT count(*) FROM bronze_events) - count(*) AS dropped_rows
FROM $clean_events
