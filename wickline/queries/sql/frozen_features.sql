-- uses: feature_table
SELECT * REPLACE (
    coalesce((SELECT min(frozen_code) FROM assets a WHERE lower(a.crypto) = lower(f.crypto)), -1)
    AS crypto_encoded
)
FROM feature_table f
