SELECT
    if(grouping(crypto) = 1, 'total', 'asset') AS scope, coalesce(crypto, '') AS crypto,
    count(*) AS row_count, count(DISTINCT (crypto, open_time)) AS candle_count,
    min(open_time) AS first_time, max(open_time) AS last_time, max(loaded_at) AS last_loaded_at
FROM raw_candles
GROUP BY ROLLUP (crypto)
