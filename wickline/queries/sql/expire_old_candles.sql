-- uses: clean_candles
SELECT
    crypto,
    count(*) FILTER (expired) AS expired_rows,
    count(*) FILTER (future) AS future_rows,
    count(*) FILTER (NOT expired AND NOT future) AS kept_rows,
    min(open_time) FILTER (NOT expired AND NOT future) AS first_kept,
    max(open_time) FILTER (NOT expired AND NOT future) AS last_kept
FROM (
    SELECT
        *,
        open_time < '2025-01-01 00:00:00+00' AS expired,
        open_time > '2026-01-01 00:00:00+00' AS future
    FROM clean_candles
)
GROUP BY crypto
