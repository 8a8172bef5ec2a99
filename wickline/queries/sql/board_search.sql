-- uses: usable_snapshots, decode_market_snapshots
WITH seen AS (
    SELECT
        search_id, snapshot_id,
        lower(regexp_replace(
            coalesce(search_text, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )) AS wanted
    FROM board_searches JOIN usable_snapshots USING (feed_id)
    WHERE fetched_at <= searched_at
    QUALIFY
        row_number() OVER (PARTITION BY search_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT search_id, "position", snapshot_id, coin_id, name, symbol
FROM seen JOIN decode_market_snapshots USING (snapshot_id)
WHERE contains(lower(coalesce(name, '')), wanted) OR contains(lower(coalesce(symbol, '')), wanted)
