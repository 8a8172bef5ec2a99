-- uses: candle_history_scan, hourly_cap_grid
WITH covered AS (
    SELECT aggregator_id, min(grid_time) AS first_hour, max(grid_time) AS last_hour
    FROM hourly_cap_grid
    GROUP BY aggregator_id
)
SELECT
    crypto, open_time, open_price, high_price, low_price, close_price, volume, close_time,
    market_cap
FROM assets a
JOIN candle_history_scan ON symbol = exchange_symbol
JOIN covered c ON c.aggregator_id = a.aggregator_id
LEFT JOIN hourly_cap_grid g ON g.aggregator_id = a.aggregator_id AND grid_time = open_time
WHERE scheduled AND open_time BETWEEN first_hour AND last_hour
