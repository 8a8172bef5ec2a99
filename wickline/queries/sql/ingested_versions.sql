-- uses: ingest_raw_layer
SELECT *, 0 AS row_id, open_time AS loaded_at FROM ingest_raw_layer
