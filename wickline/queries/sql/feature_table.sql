-- uses: clean_candles
WITH moves AS (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY crypto ORDER BY open_time) AS move
    FROM clean_candles
)
SELECT
    crypto, open_time AS "timestamp", close_price AS price_usd, market_cap,
    100 * move / nullif(lag(close_price) OVER series, 0) AS change_1h_pct,
    100 * (close_price - lag(close_price, 24) OVER series)
        / nullif(lag(close_price, 24) OVER series, 0) AS change_24h_pct,
    100 * (close_price - lag(close_price, 168) OVER series)
        / nullif(lag(close_price, 168) OVER series, 0) AS change_7d_pct,
    CASE WHEN count(*) OVER last_720 = 1 THEN NULL
         WHEN min(close_price) OVER last_720 = max(close_price) OVER last_720 THEN 0
         ELSE stddev_samp(close_price) OVER last_720 END AS volatility_30d,
    CASE WHEN min(move) OVER last_14 < 0
         THEN 100 * sum(greatest(move, 0)) OVER last_14 / sum(abs(move)) OVER last_14
         ELSE 100 END AS rsi_14,
    sum(volume) OVER (series ROWS 23 PRECEDING) AS volume_24h,
    CAST(dense_rank() OVER (ORDER BY crypto) - 1 AS INTEGER) AS crypto_encoded,
    CAST(hour(open_time) AS INTEGER) AS "hour",
    CAST(dayofweek(open_time) + 1 AS INTEGER) AS day_of_week,
    CAST(month(open_time) AS INTEGER) AS "month"
FROM moves
WINDOW
    series AS (PARTITION BY crypto ORDER BY open_time),
    last_14 AS (PARTITION BY crypto ORDER BY open_time ROWS 13 PRECEDING),
    last_720 AS (PARTITION BY crypto ORDER BY open_time ROWS 719 PRECEDING)
