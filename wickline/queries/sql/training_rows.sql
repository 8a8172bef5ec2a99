-- uses: feature_table
WITH numbered AS (
    SELECT
        *, row_number() OVER (ORDER BY "timestamp", crypto) - 1 AS row_index, count(*) OVER () AS n
    FROM feature_table
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    * EXCLUDE (n),
    row_index >= floor(0.8 * n) AS in_holdout,
    CASE WHEN row_index >= n - 5 * (n // 6)
         THEN CAST(5 - (n - 1 - row_index) // (n // 6) AS INTEGER) END AS test_fold
FROM numbered
