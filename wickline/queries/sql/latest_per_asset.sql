-- uses: rated_features
SELECT * FROM rated_features
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY "timestamp" DESC, crypto DESC) = 1
