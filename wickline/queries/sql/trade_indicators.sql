-- uses: valid_trades
WITH moves AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id) AS previous
    FROM valid_trades
)
SELECT
    symbol, trade_id, trade_time, price,
    100 * (price - previous) / nullif(previous, 0) AS change_pct,
    CASE WHEN previous IS NULL THEN NULL
         WHEN min(price) OVER last_720 = max(price) OVER last_720 THEN 0
         ELSE stddev_samp(price) OVER last_720 END AS volatility_720,
    coalesce(100 - 100 / (1 + avg(greatest(price - previous, 0)) OVER last_14
        / nullif(avg(greatest(previous - price, 0)) OVER last_14, 0)), 100) AS rsi_14,
    sum(quantity) OVER last_24 AS quantity_24
FROM moves
WINDOW
    last_14 AS (PARTITION BY symbol ORDER BY trade_time, trade_id ROWS 13 PRECEDING),
    last_24 AS (PARTITION BY symbol ORDER BY trade_time, trade_id ROWS 23 PRECEDING),
    last_720 AS (PARTITION BY symbol ORDER BY trade_time, trade_id ROWS 719 PRECEDING)
