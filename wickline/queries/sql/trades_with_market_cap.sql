-- uses: decode_cap_series
SELECT
    symbol, trade_id, trade_time, CASE WHEN isfinite(price) THEN price END AS price,
    crypto, observed_at, market_cap
FROM (SELECT DISTINCT * FROM trades)
LEFT JOIN assets a ON symbol = exchange_symbol
ASOF LEFT JOIN decode_cap_series c
    ON a.aggregator_id = c.aggregator_id AND trade_time >= observed_at
