-- uses: bronze_versions
SELECT
    table_name, version, loaded_at,
    count(*) AS rows_added,
    count(DISTINCT source_file) AS files,
    count(id) FILTER (occurrence = 1) AS new_ids,
    (sum(count(*)) OVER (PARTITION BY table_name ORDER BY version))::BIGINT AS total_rows
FROM bronze_versions
GROUP BY table_name, version, loaded_at
