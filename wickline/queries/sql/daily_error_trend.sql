-- uses: measurable_predictions
SELECT
    model_date, CAST(open_time AS DATE) AS candle_date,
    count(*) AS samples, count(DISTINCT crypto) AS asset_count,
    avg(error) AS mae, sqrt(avg(error * error)) AS rmse, max(error) AS worst_error,
    first(crypto ORDER BY error DESC, prediction_id) AS worst_crypto,
    first(open_time ORDER BY error DESC, prediction_id) AS worst_time
FROM measurable_predictions
GROUP BY model_date, candle_date
