-- uses: typed_candles
SELECT *
FROM typed_candles
QUALIFY row_number() OVER (PARTITION BY crypto, open_time ORDER BY loaded_at DESC, row_id DESC) = 1
