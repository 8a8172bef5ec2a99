-- uses: typed_candles
SELECT
    crypto, CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
    count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (
        complete AND (open_price > 0 AND volume >= 0 AND high_price >= low_price) IS NOT TRUE
    ) AS invalid_rows,
    count(*) FILTER (loaded_at >= open_time + INTERVAL 168 HOUR) AS late_rows,
    max(open_time) AS newest_time
FROM typed_candles
GROUP BY crypto, load_date
