-- uses: last_versions, validate_clean_layer
SELECT
    (SELECT count(*) FROM raw_candles) AS raw_rows,
    (SELECT count(*) FROM raw_candles) - (SELECT count(*) FROM last_versions) AS superseded_rows,
    (SELECT count(*) FROM last_versions WHERE NOT complete) AS incomplete_rows,
    (SELECT count(*) FROM last_versions WHERE complete) AS clean_rows,
    coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '')
        AS failed_checks,
    bool_and(passed) AS published,
    if(bool_and(passed), (SELECT count(*) FROM last_versions WHERE complete), 0) AS feature_rows
FROM validate_clean_layer
WHERE check_name <> 'all_checks'
