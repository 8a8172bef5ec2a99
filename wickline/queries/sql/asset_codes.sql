-- uses: clean_candles
SELECT
    crypto,
    CAST(row_number() OVER (ORDER BY crypto) - 1 AS INTEGER) AS rank_code,
    coalesce(registered, -1) AS frozen_code,
    rank_code = frozen_code AS agrees
FROM (SELECT DISTINCT crypto FROM clean_candles)
LEFT JOIN (SELECT lower(crypto) AS coin, min(frozen_code) AS registered FROM assets GROUP BY coin)
    ON coin = lower(crypto)
