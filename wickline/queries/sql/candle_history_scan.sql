-- uses: decode_candle_pages
SELECT
    symbol, open_time, open_price, high_price, low_price, close_price, volume, close_time, page_id,
    count(*) OVER (PARTITION BY symbol, open_time) AS versions
FROM decode_candle_pages
WHERE open_time BETWEEN '2025-01-01 00:00:00+00' AND '2026-01-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time ORDER BY fetched_at DESC, page_id DESC, "position" DESC
) = 1
