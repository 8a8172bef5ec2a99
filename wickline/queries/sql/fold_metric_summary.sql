-- uses: measurable_predictions
WITH placed AS (
    SELECT
        *,
        5 - (row_number() OVER newest_first - 1)
            // nullif(count(*) OVER (PARTITION BY model_date) // 6, 0) AS fold
    FROM measurable_predictions
    WINDOW newest_first AS (
        PARTITION BY model_date ORDER BY open_time DESC, crypto DESC, prediction_id DESC
    )
),
folds AS (
    SELECT
        model_date, 'fold_' || fold AS split,
        count(*) AS samples, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
        CASE WHEN samples = 1 THEN NULL
             WHEN min(actual) = max(actual) THEN CAST(max(error) = 0 AS DOUBLE)
             ELSE 1 - rmse * rmse / var_pop(actual) END AS r2
    FROM placed
    WHERE fold >= 1
    GROUP BY model_date, fold
)
SELECT * FROM folds
UNION ALL
SELECT model_date, 'mean', CAST(sum(samples) AS BIGINT), avg(mae), avg(rmse), avg(r2)
FROM folds
GROUP BY model_date
