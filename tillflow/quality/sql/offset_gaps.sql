WITH offsets AS (
    SELECT "partition", "offset", count(*) AS times, min(kafka_timestamp) AS noticed_at,
        lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS previous
    FROM bronze_events
    GROUP BY "partition", "offset"
)
SELECT "partition", previous + 1 AS first_offset, "offset" - 1 AS last_offset, 'gap' AS kind,
    "offset" - previous - 1 AS messages, noticed_at
FROM offsets WHERE "offset" > previous + 1
UNION ALL
SELECT "partition", "offset", "offset", 'repeat', times - 1, noticed_at FROM offsets WHERE times > 1
