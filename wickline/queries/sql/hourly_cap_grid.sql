-- uses: decode_cap_series
WITH grid AS (
    SELECT aggregator_id, unnest(generate_series(
        date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR
    )) AS grid_time
    FROM decode_cap_series
    GROUP BY aggregator_id
)
SELECT g.aggregator_id, grid_time, observed_at, market_cap
FROM grid g
ASOF LEFT JOIN decode_cap_series c ON g.aggregator_id = c.aggregator_id AND grid_time >= observed_at
