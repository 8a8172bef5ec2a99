SELECT crypto, token, count(*) AS cell_count
FROM (
    SELECT crypto, unnest([crypto, open_price, high_price, low_price, close_price, volume]) AS token
    FROM raw_candles
)
WHERE token IN ('-', 'null', 'NULL', 'None', '', ' ')
GROUP BY crypto, token
