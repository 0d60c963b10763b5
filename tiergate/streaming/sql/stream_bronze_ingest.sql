-- uses: loaded_files
SELECT entity, file_name, row_count, malformed_rows, distinct_ids
FROM loaded_files
