-- uses: candles_from_trades, hourly_cap_grid
SELECT crypto, open_time, close_price, volume, market_cap
FROM candles_from_trades
JOIN assets a ON symbol = exchange_symbol
LEFT JOIN hourly_cap_grid g ON g.aggregator_id = a.aggregator_id AND grid_time = open_time
