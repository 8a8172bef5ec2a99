-- uses: clean_candles
WITH recent AS (
    SELECT
        lower(crypto) AS coin, list(close_price ORDER BY open_time DESC, crypto DESC)[:7] AS prices
    FROM clean_candles
    GROUP BY coin
),
points AS (
    SELECT crypto, prices, CAST(unnest(range(1, 8)) AS INTEGER) AS point
    FROM assets LEFT JOIN recent ON coin = lower(crypto)
)
SELECT
    crypto, point,
    CASE WHEN prices IS NULL THEN 50
         WHEN list_min(prices) = list_max(prices) THEN 0
         ELSE round(100 * (prices[least(8 - point, len(prices))] - list_min(prices))
             / (list_max(prices) - list_min(prices)), 2) END AS trend_value
FROM points
