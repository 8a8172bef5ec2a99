-- uses: feature_table
SELECT
    lower(crypto) AS coin, *,
    CASE WHEN volatility_30d > 5 THEN 'high' WHEN volatility_30d > 2 THEN 'medium' ELSE 'low' END
        AS risk_level
FROM feature_table
