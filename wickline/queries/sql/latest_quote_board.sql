-- uses: decode_market_snapshots
WITH quotes AS (
    SELECT * FROM decode_market_snapshots
    WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id ORDER BY fetched_at DESC, snapshot_id DESC, "position" DESC
    ) = 1
)
SELECT
    CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS board_rank,
    coin_id, name, symbol, current_price, market_cap, change_24h_pct, fetched_at
FROM quotes
WHERE market_cap IS NOT NULL
QUALIFY board_rank <= 100
