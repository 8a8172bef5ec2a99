-- uses: named_trade_candles as clean_candles, feature_table
SELECT * FROM feature_table
