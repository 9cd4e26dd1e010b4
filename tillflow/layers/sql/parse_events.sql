SELECT * EXCLUDE (event_timestamp, raw_json) FROM $stream_ingest
