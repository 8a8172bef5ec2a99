-- uses: clean_candles
WITH figures AS (
    SELECT
        count(*) AS row_count,
        count(*) - count(DISTINCT (crypto, open_time)) AS unique_key,
        count(*) - count(open_price) AS not_null_open_price,
        count(*) - count(close_price) AS not_null_close_price,
        count(*) - count(volume) AS not_null_volume,
        count(*) FILTER ((open_price > 0) IS NOT TRUE) AS open_positive,
        count(*) FILTER ((volume >= 0) IS NOT TRUE) AS volume_non_negative,
        count(*) FILTER ((high_price >= low_price) IS NOT TRUE) AS high_ge_low,
        (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(open_time))) / 3600e6 AS age,
        count(DISTINCT crypto) AS asset_count
    FROM clean_candles
),
checks (check_name, observed, passed) AS (
    SELECT 'non_empty', row_count, row_count > 0 FROM figures
    UNION ALL
    SELECT 'has_' || unnest([
        'crypto', 'open_time', 'open_price', 'high_price', 'low_price', 'close_price', 'volume',
        'close_time', 'market_cap'
    ]), 1, true
    UNION ALL
    SELECT name, value, value = 0
    FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (row_count, age, asset_count)))
    UNION ALL
    SELECT 'fresh', age, coalesce(age < 168, false) FROM figures
    UNION ALL
    SELECT 'asset_count', asset_count, asset_count = (SELECT count(*) FROM assets) FROM figures
    UNION ALL
    SELECT 'balanced', stddev_samp(n), coalesce(stddev_samp(n) < 100, false)
    FROM (SELECT count(*) AS n FROM clean_candles GROUP BY crypto)
)
SELECT * FROM checks
UNION ALL
SELECT 'all_checks', count(*) FILTER (NOT passed), bool_and(passed) FROM checks
