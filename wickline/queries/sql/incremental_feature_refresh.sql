-- uses: frozen_features
SELECT * FROM frozen_features f
WHERE "timestamp" >= (
    SELECT min(open_time) FROM raw_candles r
    WHERE r.crypto = f.crypto AND loaded_at >= '2025-12-25 00:00:00+00'
)
