WITH cells AS (
    SELECT
        crypto,
        unnest([
            'crypto', 'open_time', 'open_price', 'high_price', 'low_price', 'close_price', 'volume',
            'close_time', 'market_cap'
        ]) AS column_name,
        unnest([
            crypto IS NULL, open_time IS NULL, open_price IS NULL, high_price IS NULL,
            low_price IS NULL, close_price IS NULL, volume IS NULL, close_time IS NULL,
            market_cap IS NULL OR isnan(market_cap)
        ]) AS missing
    FROM raw_candles
)
SELECT
    crypto, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
    round_even(10000 * null_count / row_count, 0) / 100 AS null_pct
FROM cells
GROUP BY crypto, column_name
