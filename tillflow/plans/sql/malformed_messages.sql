WITH typed AS (
    SELECT *, nullif(concat_ws(',',
        if(json_type(payload, 'price') != 'NULL' AND price IS NULL, 'price', NULL),
        if(json_type(payload, 'quantity') != 'NULL' AND quantity IS NULL, 'quantity', NULL),
        if(json_type(payload, 'total_amount') != 'NULL' AND total_amount IS NULL, 'total_amount', NULL)
    ), '') AS bad_fields, coalesce(strlen(raw_json), 0) AS payload_bytes
    FROM $message_objects JOIN $parse_events USING ("partition", "offset")
)
SELECT "partition", "offset",
    CASE WHEN payload_bytes = 0 THEN 'no_payload' WHEN payload IS NULL THEN 'not_an_object' ELSE 'mistyped_field' END
        AS reason,
    bad_fields, payload_bytes
FROM typed
WHERE payload IS NULL OR bad_fields IS NOT NULL
