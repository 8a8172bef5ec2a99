-- uses: clean_candles
WITH moves AS (
    SELECT
        *,
        greatest(close_price - lag(close_price) OVER steps, 0) AS gain,
        greatest(lag(close_price) OVER steps - close_price, 0) AS loss
    FROM clean_candles
    WINDOW steps AS (PARTITION BY crypto ORDER BY open_time)
)
SELECT
    crypto, open_time AS "timestamp",
    avg(close_price) OVER (series ROWS 23 PRECEDING) AS sma_24,
    avg(close_price) OVER (series ROWS 167 PRECEDING) AS sma_168,
    avg(close_price) OVER (series ROWS 719 PRECEDING) AS sma_720,
    gain, loss,
    avg(gain) OVER (series ROWS 13 PRECEDING) AS avg_gain_14,
    avg(loss) OVER (series ROWS 13 PRECEDING) AS avg_loss_14
FROM moves
WINDOW series AS (PARTITION BY crypto ORDER BY open_time)
