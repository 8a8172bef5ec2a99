-- uses: clean_candles
WITH closing AS (
    SELECT CAST(open_time AS DATE) AS candle_date, crypto, market_cap, close_price AS price_usd
    FROM clean_candles
    WHERE market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crypto, candle_date ORDER BY open_time DESC) = 1
),
ranked AS (
    SELECT
        candle_date,
        (row_number() OVER (PARTITION BY candle_date ORDER BY market_cap DESC, crypto))::INTEGER
            AS market_cap_rank,
        crypto, market_cap, price_usd
    FROM closing
    QUALIFY market_cap_rank <= 100
)
SELECT r.*, earlier.market_cap_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.crypto = r.crypto AND earlier.candle_date = r.candle_date - 1
