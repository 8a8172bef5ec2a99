-- uses: final_predictions
WITH successions AS (
    SELECT model_date, lag(model_date) OVER (ORDER BY model_date) AS previous_date
    FROM past_predictions
    GROUP BY model_date
)
SELECT
    newer.model_date, newer.crypto, previous_date, count(*) AS shared_rows,
    avg(newer.error) AS mae, avg(older.error) AS previous_mae,
    count(*) FILTER (newer.error < older.error) AS better_rows,
    count(*) FILTER (newer.error > older.error) AS worse_rows
FROM final_predictions newer
JOIN successions USING (model_date)
JOIN final_predictions older
  ON older.model_date = previous_date
 AND older.crypto = newer.crypto
 AND older.open_time = newer.open_time
GROUP BY ALL
