SELECT * FROM stream_ingest
