-- uses: typed_candles
WITH described AS (
    SELECT
        unnest([
            'row_id', 'crypto', 'open_time', 'open_price', 'high_price', 'low_price', 'close_price',
            'volume', 'close_time', 'market_cap', 'loaded_at'
        ]) AS column_name,
        CAST(unnest(range(1, 12)) AS INTEGER) AS "position",
        unnest([
            'bigint', 'string', 'timestamp', 'string', 'string', 'string', 'string',
            'string', 'bigint', 'double', 'timestamp'
        ]) AS data_type,
        unnest([
            count(r.row_id), count(r.crypto), count(r.open_time), count(r.open_price),
            count(r.high_price), count(r.low_price), count(r.close_price), count(r.volume),
            count(r.close_time), count(*) FILTER (NOT isnan(r.market_cap)), count(r.loaded_at)
        ]) AS non_null_count,
        unnest([
            NULL, count(*) FILTER (isfinite(TRY_CAST(r.crypto AS DOUBLE))), NULL,
            count(t.open_price), count(t.high_price), count(t.low_price), count(t.close_price),
            count(t.volume), NULL, NULL, NULL
        ]) AS numeric_count
    FROM raw_candles r JOIN typed_candles t USING (row_id)
)
SELECT * EXCLUDE (numeric_count), data_type = 'string' AS is_text, numeric_count
FROM described
