-- uses: clean_candles
WITH placed AS (
    SELECT *, '4h' AS bar_size, time_bucket(INTERVAL 4 HOUR, open_time) AS bar_start
    FROM clean_candles
    UNION ALL
    SELECT *, '1d', date_trunc('day', open_time) FROM clean_candles
    UNION ALL
    SELECT *, '1w', date_trunc('week', open_time) FROM clean_candles
)
SELECT
    crypto, bar_size, bar_start,
    first(open_price ORDER BY open_time) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY open_time) AS close_price,
    sum(volume) AS volume,
    last(market_cap ORDER BY open_time) FILTER (market_cap IS NOT NULL) AS market_cap,
    count(*) AS candle_count
FROM placed
GROUP BY crypto, bar_size, bar_start
