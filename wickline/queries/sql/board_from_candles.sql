-- uses: feature_table
WITH weeks AS (
    SELECT
        crypto,
        arg_max(f, "timestamp") AS newest,
        list(price_usd ORDER BY "timestamp") AS sparkline
    FROM feature_table f
    WHERE "timestamp" > '2025-12-25 00:00:00+00' AND "timestamp" <= '2026-01-01 00:00:00+00'
    GROUP BY crypto
)
SELECT
    CAST(row_number() OVER (ORDER BY newest.market_cap DESC, crypto) AS INTEGER) AS market_cap_rank,
    crypto, newest."timestamp" AS quote_time, newest.price_usd AS current_price,
    newest.market_cap AS market_cap, newest.change_24h_pct AS change_24h_pct, sparkline,
    lower(crypto) IN (SELECT lower(crypto) FROM assets) AS supported
FROM weeks
WHERE newest.market_cap IS NOT NULL
QUALIFY market_cap_rank <= 100
