SELECT *, abs(actual - predicted) AS error
FROM past_predictions
WHERE isfinite(actual) AND isfinite(predicted)
