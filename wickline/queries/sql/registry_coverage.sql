WITH mentions AS (
    SELECT lower(crypto) AS coin, true AS registered FROM assets
    UNION ALL BY NAME
    SELECT lower(crypto) AS coin, crypto AS spelling FROM raw_candles
    UNION ALL BY NAME
    SELECT lower(coin) AS coin, request_id FROM signal_requests WHERE coin IS NOT NULL
)
SELECT
    coin, row_number() OVER (ORDER BY coin) AS "position", count(registered) > 0 AS supported,
    count(spelling) AS raw_rows, count(DISTINCT spelling) AS spellings,
    count(DISTINCT request_id) AS request_count
FROM mentions
GROUP BY coin
