-- uses: bronze_versions, bronze_table_names
SELECT s.table_name, s.snapshot, max(v.version) AS version, count(v.version) AS row_count,
    count(DISTINCT v.id) AS distinct_ids
FROM (SELECT table_name, unnest(['version_0', 'as_of', 'now']) AS snapshot FROM bronze_table_names) s
LEFT JOIN bronze_versions v ON v.table_name = s.table_name AND CASE s.snapshot
    WHEN 'version_0' THEN v.version = 0
    WHEN 'as_of' THEN v.loaded_at <= '2024-05-01'
    ELSE true
END
GROUP BY s.table_name, s.snapshot
