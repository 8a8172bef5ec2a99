-- uses: rated_features
WITH requests AS (
    SELECT DISTINCT
        request_id, requested_at,
        CASE WHEN lower(coin) IN (SELECT lower(crypto) FROM assets) THEN lower(coin) END AS coin
    FROM signal_requests
),
history AS (
    SELECT * FROM rated_features
    QUALIFY row_number() OVER (PARTITION BY coin, "timestamp" ORDER BY crypto DESC) = 1
)
SELECT
    request_id,
    CASE WHEN r.coin IS NULL THEN 'unsupported' WHEN h.coin IS NULL THEN 'no_data' ELSE 'ok' END
        AS status,
    "timestamp", price_usd, change_24h_pct, rsi_14, risk_level
FROM requests r ASOF LEFT JOIN history h ON r.coin = h.coin AND requested_at >= "timestamp"
