-- uses: landing_rows
SELECT folder, file_name, coalesce(n, 0) AS row_count
FROM (SELECT DISTINCT folder, file_name FROM landing_lines)
LEFT JOIN (SELECT folder, file_name, count(*) AS n FROM landing_rows GROUP BY ALL) USING (folder, file_name)
