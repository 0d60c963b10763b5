-- uses: landing_rows, declared_fields
SELECT
    folder AS entity,
    file_name,
    count(*) FILTER (field_name = key_name) AS row_count,
    count(*) FILTER (field_name = key_name AND fields IS NULL) AS malformed_rows,
    count(DISTINCT fields ->> key_name) AS distinct_ids,
    count(fields ->> field_name) AS filled_values
FROM landing_rows JOIN declared_fields USING (folder)
GROUP BY folder, file_name
