-- uses: clean_candles
WITH timed AS (SELECT *, epoch_us(open_time) AS micros FROM clean_candles)
SELECT
    c.crypto, c.open_time AS "timestamp", c.close_price AS price_usd,
    100 * (c.close_price - h.close_price) / nullif(h.close_price, 0) AS change_1h_pct,
    100 * (c.close_price - d.close_price) / nullif(d.close_price, 0) AS change_24h_pct,
    100 * (c.close_price - w.close_price) / nullif(w.close_price, 0) AS change_7d_pct,
    sum(c.volume) OVER last_day AS volume_24h,
    count(*) OVER last_day AS candles_24h,
    CASE WHEN count(*) OVER last_month = 1 THEN NULL
         WHEN min(c.close_price) OVER last_month = max(c.close_price) OVER last_month THEN 0
         ELSE stddev_samp(c.close_price) OVER last_month END AS volatility_30d
FROM timed c
ASOF LEFT JOIN timed h ON c.crypto = h.crypto AND c.micros - 3600000000 >= h.micros
ASOF LEFT JOIN timed d ON c.crypto = d.crypto AND c.micros - 24 * 3600000000 >= d.micros
ASOF LEFT JOIN timed w ON c.crypto = w.crypto AND c.micros - 168 * 3600000000 >= w.micros
WINDOW
    last_day AS (PARTITION BY c.crypto ORDER BY c.micros RANGE 24 * 3600000000 - 1 PRECEDING),
    last_month AS (PARTITION BY c.crypto ORDER BY c.micros RANGE 720 * 3600000000 - 1 PRECEDING)
