-- uses: rejected_responses
WITH usable AS MATERIALIZED (
    SELECT * FROM cap_responses
    ANTI JOIN rejected_responses ON source = 'cap_responses' AND source_id = response_id
),
sent AS (
    SELECT
        response_id, aggregator_id, fetched_at,
        unnest(list) AS pair, generate_subscripts(list, 1) AS place
    FROM (SELECT *, CAST(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS list FROM usable)
)
SELECT
    aggregator_id,
    epoch_ms(CAST(pair[1] AS BIGINT)) AT TIME ZONE 'UTC' AS observed_at,
    CASE WHEN isfinite(pair[2]) THEN pair[2] END AS market_cap
FROM sent
WHERE len(pair) = 2
  AND pair[1] = floor(pair[1])
  AND pair[1] BETWEEN 0 AND epoch_ms(TIMESTAMP '2262-01-01') - 1
QUALIFY row_number() OVER (
    PARTITION BY aggregator_id, pair[1] ORDER BY fetched_at DESC, response_id DESC, place DESC
) = 1
