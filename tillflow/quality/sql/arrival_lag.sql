WITH lags AS (
    SELECT timezone('UTC', kafka_timestamp)::DATE AS arrival_date,
        timezone('UTC', event_timestamp)::DATE AS event_date,
        (epoch_us(kafka_timestamp) - epoch_us(event_timestamp)) / 1e6 AS lag,
        (epoch_us(ingested_at) - epoch_us(kafka_timestamp)) / 1e6 AS wait
    FROM bronze_events
    WHERE event_timestamp IS NOT NULL
), ranked AS (
    SELECT *,
        100 * count(*) OVER (PARTITION BY arrival_date ORDER BY lag) // count(*) OVER (PARTITION BY arrival_date)
            AS percentile
    FROM lags
)
SELECT arrival_date, count(*) AS deliveries, count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 3600) AS over_one_hour,
    count(*) FILTER (event_date < arrival_date) AS from_earlier_day,
    min(lag) FILTER (percentile >= 50) AS p50_lag,
    min(lag) FILTER (percentile >= 95) AS p95_lag,
    min(lag) FILTER (percentile >= 99) AS p99_lag,
    max(lag) AS max_lag, max(wait) AS max_ingest_wait
FROM ranked
GROUP BY arrival_date
