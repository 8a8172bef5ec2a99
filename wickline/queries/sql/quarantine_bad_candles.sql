-- uses: last_versions
SELECT
    crypto, open_time, row_id,
    concat_ws(',',
        CASE WHEN open_price IS NULL THEN 'missing_open' END,
        CASE WHEN close_price IS NULL THEN 'missing_close' END,
        CASE WHEN volume IS NULL THEN 'missing_volume' END,
        CASE WHEN high_price IS NULL THEN 'missing_high' END,
        CASE WHEN low_price IS NULL THEN 'missing_low' END,
        CASE WHEN open_price <= 0 THEN 'open_not_positive' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END
    ) AS reasons
FROM last_versions
WHERE reasons <> ''
