-- uses: ingested_versions as raw_candles, typed_candles
SELECT lower(crypto) AS asset_key, * EXCLUDE (row_id, loaded_at, complete) FROM typed_candles
