-- uses: valid_trades
SELECT
    symbol, date_trunc('hour', trade_time) AS open_time,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(quantity) AS volume, count(*) AS trade_count
FROM valid_trades
GROUP BY symbol, open_time
