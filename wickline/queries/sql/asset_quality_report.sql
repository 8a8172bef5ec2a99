-- uses: clean_candles
SELECT
    crypto, count(*) AS row_count,
    count(*) FILTER (open_price <= 0) AS bad_open,
    count(*) FILTER (volume < 0) AS bad_volume,
    count(*) FILTER ((high_price >= low_price) IS NOT TRUE) AS bad_range,
    max(open_time) AS last_time,
    last_time > '2025-12-25 00:00:00+00' AS fresh,
    fresh AND bad_open + bad_volume + bad_range = 0 AS passed
FROM clean_candles
GROUP BY crypto
