-- uses: measurable_predictions
SELECT * FROM measurable_predictions
WHERE prediction_id IN (
    SELECT max(prediction_id) FROM past_predictions GROUP BY model_date, crypto, open_time
)
