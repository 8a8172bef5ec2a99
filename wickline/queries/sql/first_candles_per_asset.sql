-- uses: clean_candles
SELECT
    *,
    CAST(row_number() OVER (PARTITION BY crypto ORDER BY open_time) AS INTEGER) AS "position",
    count(*) OVER (PARTITION BY crypto) AS asset_rows
FROM clean_candles
QUALIFY "position" <= 10
