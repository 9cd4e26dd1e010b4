-- The topic in the shape of bronze. The time of ingestion differs with every run and is left null.
SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM $stream_ingest
