-- uses: scheduled_assets as assets, ingested_versions as raw_candles, validate_clean_layer, feature_table
SELECT * FROM feature_table WHERE (SELECT bool_and(passed) FROM validate_clean_layer)
