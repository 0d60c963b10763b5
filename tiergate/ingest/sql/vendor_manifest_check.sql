-- uses: landing_files
WITH listed AS (
    SELECT
        fields ->> 'folder' AS folder,
        fields ->> 'file_name' AS file_name,
        max(try_cast(fields ->> 'rows' AS BIGINT)) AS expected_rows
    FROM landing_rows r
    WHERE r.folder = 'manifest'
        AND json_type(fields, 'folder') = 'VARCHAR'
        AND json_type(fields, 'file_name') = 'VARCHAR'
        AND json_type(fields, 'rows') IN ('BIGINT', 'UBIGINT')
    GROUP BY 1, 2
)
SELECT folder, file_name, expected_rows, row_count AS actual_rows, CASE
    WHEN row_count IS NULL THEN 'missing'
    WHEN expected_rows IS NULL THEN 'unlisted'
    WHEN expected_rows <> row_count THEN 'mismatch'
    ELSE 'ok'
END AS status
FROM listed FULL JOIN landing_files USING (folder, file_name)
WHERE folder <> 'manifest' OR expected_rows IS NOT NULL
