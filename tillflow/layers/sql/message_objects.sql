-- Each message with its payload as JSON, if that is one complete object.
SELECT *, CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_json AS JSON) END AS payload
FROM $envelope_decode
