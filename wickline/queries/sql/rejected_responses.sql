WITH responses AS (
    SELECT 'candle_pages' AS source, page_id AS source_id, fetched_at, http_status, body
    FROM candle_pages
    UNION ALL
    SELECT 'cap_responses', response_id, fetched_at, http_status, body FROM cap_responses
    UNION ALL
    SELECT 'market_snapshots', snapshot_id, fetched_at, http_status, body FROM market_snapshots
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM responses)
SELECT
    source, source_id, fetched_at, http_status,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN body IS NULL OR regexp_full_match(body, '[ \t-\r]*') THEN 'no_body'
        WHEN doc IS NULL THEN 'not_json'
        WHEN (CASE source
            WHEN 'candle_pages' THEN
                json_type(doc) = 'ARRAY' AND list_has_all(['ARRAY'], json_type(doc, '$[*]'))
            WHEN 'market_snapshots' THEN
                json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
            ELSE
                json_type(doc, '$.market_caps') = 'ARRAY'
                AND list_has_all(['ARRAY'], json_type(doc, '$.market_caps[*]'))
                AND list_has_all(
                    ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.market_caps[*][*]')
                )
        END) IS NOT TRUE THEN 'wrong_shape'
    END AS reason
FROM parsed
WHERE reason IS NOT NULL
