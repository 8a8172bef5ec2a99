-- uses: clean_candles
WITH covered AS (SELECT DISTINCT crypto, date_trunc('hour', open_time) AS slot FROM clean_candles),
gaps AS (
    SELECT
        crypto,
        slot + INTERVAL 1 HOUR AS gap_start,
        lead(slot) OVER (PARTITION BY crypto ORDER BY slot) - INTERVAL 1 HOUR AS gap_end
    FROM covered
    QUALIFY gap_start <= gap_end
)
SELECT
    *,
    date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
    (
        SELECT count(DISTINCT date_trunc('hour', open_time)) FROM raw_candles r
        WHERE r.crypto = gaps.crypto AND date_trunc('hour', open_time) BETWEEN gap_start AND gap_end
    ) AS dropped_hours
FROM gaps
