-- uses: export_predictions_csv
SELECT
    model_date, 'ok' AS status, count(*) AS samples,
    round(avg(error), 4) AS mae, round(sqrt(avg(error * error)), 4) AS rmse
FROM export_predictions_csv
GROUP BY model_date
