-- uses: rejected_responses
WITH usable AS MATERIALIZED (
    SELECT * FROM candle_pages
    WHERE page_id NOT IN (SELECT source_id FROM rejected_responses WHERE source = 'candle_pages')
),
sent AS (
    SELECT
        page_id, symbol, fetched_at, unnest(list) AS candle, generate_subscripts(list, 1) AS place
    FROM (SELECT *, json_extract(body, '$[*]') AS list FROM usable)
)
SELECT
    page_id, CAST(place - 1 AS INTEGER) AS "position", symbol, fetched_at,
    epoch_ms(CAST(candle ->> 0 AS BIGINT)) AT TIME ZONE 'UTC' AS open_time,
    candle ->> 1 AS open_price, candle ->> 2 AS high_price, candle ->> 3 AS low_price,
    candle ->> 4 AS close_price, candle ->> 5 AS volume,
    CASE WHEN json_type(candle, '$[6]') LIKE '%BIGINT' THEN TRY_CAST(candle ->> 6 AS BIGINT) END
        AS close_time
FROM sent
WHERE json_array_length(candle) = 12
  AND json_type(candle, '$[0]') LIKE '%BIGINT'
  AND TRY_CAST(candle ->> 0 AS BIGINT) BETWEEN 0 AND epoch_ms(TIMESTAMP '2262-01-01') - 1
