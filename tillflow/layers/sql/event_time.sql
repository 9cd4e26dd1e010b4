SELECT "partition", "offset", "timestamp", event_timestamp FROM $stream_ingest
