-- uses: usable_snapshots, decode_market_snapshots
WITH polls AS (
    SELECT
        snapshot_id, feed_id, fetched_at,
        lag(snapshot_id) OVER (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id) AS previous_id
    FROM usable_snapshots
    QUALIFY previous_id IS NOT NULL
),
places AS (
    SELECT snapshot_id, coin_id, min("position") + 1 AS new_place
    FROM decode_market_snapshots
    WHERE coin_id IS NOT NULL
    GROUP BY snapshot_id, coin_id
),
old_places AS (
    SELECT polls.snapshot_id, coin_id, new_place AS old_place
    FROM polls JOIN places ON places.snapshot_id = previous_id
)
SELECT
    snapshot_id, coin_id, feed_id, fetched_at,
    CASE WHEN old_place IS NULL THEN 'entered' WHEN new_place IS NULL THEN 'left'
         WHEN new_place < old_place THEN 'up' ELSE 'down' END AS movement,
    old_place, new_place
FROM (SELECT * FROM places FULL JOIN old_places USING (snapshot_id, coin_id))
JOIN polls USING (snapshot_id)
WHERE old_place IS DISTINCT FROM new_place
