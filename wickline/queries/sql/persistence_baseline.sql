-- uses: clean_candles, training_rows
WITH scored AS (
    SELECT t.crypto, price_usd AS actual, abs(price_usd - close_price) AS error
    FROM training_rows t
    ASOF JOIN clean_candles c ON t.crypto = c.crypto AND "timestamp" > open_time
    WHERE in_holdout
)
SELECT
    if(grouping(crypto) = 1, 'total', 'asset') AS scope, coalesce(crypto, '') AS crypto,
    count(*) AS samples, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN samples = 1 THEN NULL
         WHEN min(actual) = max(actual) THEN CAST(max(error) = 0 AS DOUBLE)
         ELSE 1 - rmse * rmse / var_pop(actual) END AS r2
FROM scored
GROUP BY ROLLUP (crypto)
HAVING samples > 0
