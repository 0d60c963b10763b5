-- uses: bronze_versions, bronze_table_names
WITH loads AS (
    SELECT
        table_name, version, loaded_at,
        count(id) FILTER (occurrence > 1) > 0 AS duplicate,
        2 * count(id) FILTER (first_loaded_at < loaded_at) > count(*) AS replay,
        sum(count(*)) OVER so_far >= 1.5 * sum(count(*) FILTER (occurrence = 1)) OVER so_far AS doubled
    FROM bronze_versions
    GROUP BY table_name, version, loaded_at
    WINDOW so_far AS (PARTITION BY table_name ORDER BY version)
)
SELECT
    table_name,
    min(version) FILTER (duplicate) AS duplicate_version,
    min(loaded_at) FILTER (duplicate) AS duplicate_at,
    min(version) FILTER (replay) AS replay_version,
    min(loaded_at) FILTER (replay) AS replay_at,
    min(version) FILTER (doubled) AS doubled_version,
    min(loaded_at) FILTER (doubled) AS doubled_at
FROM bronze_table_names LEFT JOIN loads USING (table_name)
GROUP BY table_name
