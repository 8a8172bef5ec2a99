-- uses: typed_candles
SELECT
    crypto, open_time, count(*) AS versions,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS variants,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(close_price ORDER BY loaded_at, row_id) AS first_close,
    last(close_price ORDER BY loaded_at, row_id) AS last_close,
    bool_or(complete) AND NOT last(complete ORDER BY loaded_at, row_id) AS lost
FROM typed_candles
GROUP BY crypto, open_time
HAVING variants > 1
