-- uses: usable_snapshots, decode_market_snapshots
WITH shown AS (
    SELECT snapshot_id FROM usable_snapshots
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
),
rounded AS (
    SELECT
        *,
        CASE WHEN current_price >= 1 THEN CAST(CAST(current_price AS VARCHAR) AS DECIMAL(32, 2))
             ELSE CAST(CAST(abs(current_price) AS VARCHAR) AS DECIMAL(38, 8)) END AS amount,
        CAST(CAST(abs(change_24h_pct) AS VARCHAR) AS DECIMAL(38, 2)) AS move
    FROM decode_market_snapshots SEMI JOIN shown USING (snapshot_id)
)
SELECT
    feed_id, "position", snapshot_id, market_cap_rank, coin_id, name,
    upper(coalesce(symbol, '')) AS symbol, current_price,
    coalesce(
        if(current_price < 0, '-$', '$') || format('{:,}', CAST(floor(amount) AS BIGINT)) || '.'
        || regexp_replace(right(CAST(amount AS VARCHAR), 8), '0{1,6}$', ''),
        '-'
    ) AS price_label,
    coalesce(if(change_24h_pct >= 0, '▲ ', '▼ ') || move || '%', '-') AS change_label,
    if(change_24h_pct >= 0, 'positive', 'negative') AS change_class,
    sparkline,
    coalesce(coin_id IN (SELECT aggregator_id FROM assets), false) AS supported
FROM rounded
