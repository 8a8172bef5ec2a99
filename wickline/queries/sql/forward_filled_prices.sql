-- uses: clean_candles
WITH grid AS (
    SELECT crypto, unnest(generate_series(
        date_trunc('hour', min(open_time)), max(open_time), INTERVAL 1 HOUR
    )) AS grid_time
    FROM clean_candles
    GROUP BY crypto
),
capped AS (SELECT * FROM clean_candles WHERE market_cap IS NOT NULL)
SELECT
    g.crypto, grid_time, p.open_time AS price_time, p.close_price AS price_usd, c.market_cap,
    p.open_time <> grid_time AS filled
FROM grid g
ASOF JOIN clean_candles p ON g.crypto = p.crypto AND grid_time >= p.open_time
ASOF LEFT JOIN capped c ON g.crypto = c.crypto AND grid_time >= c.open_time
