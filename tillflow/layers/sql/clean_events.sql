-- The earliest valid delivery of each event.
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM $required_fields
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, "partition", "offset") = 1
