-- uses: landing_files, landing_fields, declared_fields, bronze_table_names
WITH offending AS (
    SELECT folder, file_name FROM landing_rows WHERE fields IS NULL
    UNION ALL
    SELECT folder, file_name
    FROM landing_fields LEFT JOIN declared_fields USING (folder, field_name)
    WHERE declared_type IS NULL
        OR (json_type <> declared_type AND NOT (json_type = 'bigint' AND declared_type = 'double'))
    GROUP BY folder, file_name, row_id
)
SELECT
    f.folder AS entity, f.file_name, f.row_count,
    count(o.folder) AS bad_rows,
    bad_rows = 0 AS accepted,
    if(accepted, f.row_count, 0) AS stored_rows
FROM landing_files f LEFT JOIN offending o ON o.folder = f.folder AND o.file_name = f.file_name
WHERE f.folder IN (SELECT entity FROM bronze_table_names)
GROUP BY f.folder, f.file_name, f.row_count
