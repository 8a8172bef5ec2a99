-- uses: usable_snapshots
WITH sent AS (
    SELECT
        snapshot_id, feed_id, fetched_at,
        unnest(list) AS coin, generate_subscripts(list, 1) AS place
    FROM (SELECT *, json_extract(body, '$[*]') AS list FROM usable_snapshots)
)
SELECT
    snapshot_id, CAST(place - 1 AS INTEGER) AS "position", feed_id, fetched_at,
    coin ->> 'id' AS coin_id, coin ->> 'name' AS name, coin ->> 'symbol' AS symbol,
    coin ->> 'image' AS image,
    -- As JSON text, a string keeps its quotes and so is never taken for a number.
    TRY_CAST(CAST(coin -> 'market_cap_rank' AS VARCHAR) AS INTEGER) AS market_cap_rank,
    TRY_CAST(CAST(coin -> 'current_price' AS VARCHAR) AS DOUBLE) AS current_price,
    TRY_CAST(CAST(coin -> 'market_cap' AS VARCHAR) AS DOUBLE) AS market_cap,
    TRY_CAST(CAST(coin -> 'price_change_percentage_24h' AS VARCHAR) AS DOUBLE) AS change_24h_pct,
    TRY_CAST(coin -> '$.sparkline_in_7d.price' AS DOUBLE[]) AS sparkline
FROM sent
