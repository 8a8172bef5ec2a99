-- uses: training_rows
WITH total AS (SELECT count(*) AS n FROM training_rows HAVING n >= 6),
splits AS (
    SELECT 'fold_' || i AS split, n - (6 - i) * (n // 6) AS train_rows, n // 6 AS test_rows
    FROM (SELECT n, unnest(range(1, 6)) AS i FROM total)
    UNION ALL
    SELECT 'holdout', 4 * n // 5, n - 4 * n // 5 FROM total
)
SELECT
    split, train_rows, test_rows,
    min("timestamp") AS train_start,
    max("timestamp") FILTER (row_index < train_rows) AS train_end,
    min("timestamp") FILTER (row_index >= train_rows) AS test_start,
    max("timestamp") AS test_end,
    count(DISTINCT crypto) - count(DISTINCT crypto) FILTER (row_index < train_rows) AS unseen_assets
FROM splits JOIN training_rows ON row_index < train_rows + test_rows
GROUP BY split, train_rows, test_rows
