-- uses: frozen_features
SELECT
    crypto, "timestamp",
    coalesce(CAST(COLUMNS(* EXCLUDE (crypto, "timestamp", price_usd)) AS DOUBLE), 0) AS "\0"
FROM frozen_features
