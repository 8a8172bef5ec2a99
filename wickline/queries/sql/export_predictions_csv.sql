SELECT *, abs(actual - predicted) AS error
FROM (
    SELECT
        prediction_id, model_date, crypto, open_time AS "timestamp",
        CASE WHEN isfinite(actual) THEN actual END AS actual,
        CASE WHEN isfinite(predicted) THEN predicted END AS predicted
    FROM past_predictions
)
