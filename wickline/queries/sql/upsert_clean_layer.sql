-- uses: typed_candles, last_versions
WITH stored AS (
    SELECT crypto, open_time, true AS was_stored
    FROM typed_candles
    WHERE loaded_at < '2025-12-25 00:00:00+00'
    QUALIFY
        row_number() OVER (PARTITION BY crypto, open_time ORDER BY loaded_at DESC, row_id DESC) = 1
        AND complete
)
SELECT
    * EXCLUDE (row_id, loaded_at, complete, was_stored),
    CASE WHEN was_stored IS NULL THEN 'insert' WHEN complete IS NULL THEN 'delete'
         WHEN loaded_at >= '2025-12-25 00:00:00+00' THEN 'update' ELSE 'keep' END AS action
FROM (SELECT * FROM last_versions WHERE complete)
FULL JOIN stored USING (crypto, open_time)
