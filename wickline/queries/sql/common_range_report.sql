-- uses: candle_history_scan, hourly_cap_grid
WITH candles AS (
    SELECT symbol, count(*) AS n, min(open_time) AS lo, max(open_time) AS hi
    FROM candle_history_scan GROUP BY symbol
),
grids AS (
    SELECT aggregator_id, count(*) AS n, min(grid_time) AS lo, max(grid_time) AS hi
    FROM hourly_cap_grid GROUP BY aggregator_id
),
ranges AS (
    SELECT
        crypto, exchange_symbol, aggregator_id,
        coalesce(c.n, 0) AS candle_rows, coalesce(g.n, 0) AS grid_rows,
        CASE WHEN c.lo <= g.hi AND g.lo <= c.hi THEN greatest(c.lo, g.lo) END AS range_start,
        CASE WHEN c.lo <= g.hi AND g.lo <= c.hi THEN least(c.hi, g.hi) END AS range_end
    FROM assets
    LEFT JOIN candles c ON symbol = exchange_symbol
    LEFT JOIN grids g USING (aggregator_id)
    WHERE c.n > 0 OR g.n > 0
)
SELECT
    crypto, candle_rows, grid_rows, range_start, range_end,
    count(open_time) AS kept_rows,
    candle_rows - count(open_time) AS clipped_rows,
    count(open_time) - count(market_cap) AS kept_without_cap
FROM ranges r
LEFT JOIN candle_history_scan
    ON symbol = exchange_symbol AND open_time BETWEEN range_start AND range_end
LEFT JOIN hourly_cap_grid g ON g.aggregator_id = r.aggregator_id AND grid_time = open_time
GROUP BY crypto, candle_rows, grid_rows, range_start, range_end
