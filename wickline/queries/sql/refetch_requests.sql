-- uses: coverage_gaps
WITH missing AS (
    SELECT crypto, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS slot
    FROM coverage_gaps
)
SELECT
    crypto, exchange_symbol,
    min(slot) AS first_hour, max(slot) AS last_hour, count(*) AS missing_hours
FROM missing JOIN assets USING (crypto)
GROUP BY crypto, exchange_symbol, floor(epoch(slot) / 3600 / 1000)
