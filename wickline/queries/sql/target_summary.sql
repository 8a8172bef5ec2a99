-- uses: feature_table, training_rows
SELECT
    if(grouping(crypto) = 1, 'total', 'asset') AS scope, coalesce(crypto, '') AS crypto,
    count(t.price_usd) AS kept_rows, count(*) - count(t.price_usd) AS dropped_rows,
    min(t.price_usd) AS min_price, max(t.price_usd) AS max_price, avg(t.price_usd) AS mean_price
FROM feature_table LEFT JOIN training_rows t USING (crypto, "timestamp")
GROUP BY ROLLUP (crypto)
