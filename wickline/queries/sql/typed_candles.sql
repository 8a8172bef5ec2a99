WITH parsed AS (
    SELECT
        *,
        list_transform(
            [open_price, high_price, low_price, close_price, volume],
            lambda sent: TRY_CAST(regexp_extract(
                sent, '^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$', 1
            ) AS DOUBLE)
        ).list_transform(lambda number: CASE WHEN isfinite(number) THEN number END) AS numbers
    FROM raw_candles
)
SELECT
    row_id, loaded_at, crypto, open_time,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
    numbers[4] AS close_price, numbers[5] AS volume,
    CASE WHEN close_time >= epoch_ms(TIMESTAMP '1678-01-01')
          AND close_time < epoch_ms(TIMESTAMP '2262-01-01')
         THEN epoch_ms(close_time) AT TIME ZONE 'UTC' END AS close_time,
    CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
    numbers[1] IS NOT NULL AND numbers[4] IS NOT NULL AND numbers[5] IS NOT NULL AS complete
FROM parsed
