-- uses: decode_candle_pages
SELECT
    crypto, open_time, open_price, high_price, low_price, close_price, volume, close_time,
    page_id, fetched_at
FROM decode_candle_pages JOIN assets ON symbol = exchange_symbol
QUALIFY row_number() OVER (
    PARTITION BY crypto, open_time ORDER BY fetched_at DESC, page_id DESC, "position" DESC
) = 1
