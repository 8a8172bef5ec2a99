-- uses: rated_features
WITH varied AS (
    SELECT
        *,
        CASE WHEN isfinite(actual) AND isfinite(predicted) AND actual <> 0
             THEN 100 * (predicted - actual) / actual END AS variation
    FROM past_predictions
)
SELECT
    prediction_id, model_date, p.crypto, open_time,
    CASE WHEN variation IS NULL THEN 'no_data' WHEN variation > 0 THEN 'up' ELSE 'down' END
        AS prediction,
    round(coalesce(variation, 0), 4) AS variation_pct,
    round(least(abs(coalesce(variation, 0)) / 10, 1), 4) AS confidence,
    if(variation IS NULL, 'unknown', coalesce(risk_level, 'low')) AS risk_level
FROM varied p LEFT JOIN rated_features f ON f.crypto = p.crypto AND "timestamp" = open_time
