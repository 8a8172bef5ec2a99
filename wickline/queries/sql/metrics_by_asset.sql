-- uses: measurable_predictions
SELECT
    model_date, if(grouping(crypto) = 1, 'total', 'asset') AS scope, coalesce(crypto, '') AS crypto,
    count(*) AS samples, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN samples = 1 THEN NULL
         WHEN min(actual) = max(actual) THEN CAST(max(error) = 0 AS DOUBLE)
         ELSE 1 - rmse * rmse / var_pop(actual) END AS r2
FROM measurable_predictions
GROUP BY model_date, ROLLUP (crypto)
