-- uses: last_versions
SELECT * EXCLUDE (row_id, loaded_at, complete) FROM last_versions WHERE complete
