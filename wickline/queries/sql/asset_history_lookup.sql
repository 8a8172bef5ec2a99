-- uses: feature_table
SELECT * FROM feature_table
WHERE lower(crypto) = (
    SELECT lower(coin) AS wanted FROM signal_requests
    WHERE coin IS NOT NULL
    GROUP BY wanted
    ORDER BY count(DISTINCT request_id) DESC, wanted
    LIMIT 1
)
