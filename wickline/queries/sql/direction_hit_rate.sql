-- uses: final_predictions
SELECT
    p.model_date, p.crypto, count(*) AS calls,
    count(*) FILTER (p.predicted > p.actual) AS up_calls,
    count(*) FILTER ((p.predicted > p.actual) = (later.actual > p.actual)) AS hits,
    hits / calls AS hit_rate
FROM final_predictions p
JOIN final_predictions later
  ON later.model_date = p.model_date
 AND later.crypto = p.crypto
 AND later.open_time = p.open_time + INTERVAL 1 HOUR
GROUP BY p.model_date, p.crypto
