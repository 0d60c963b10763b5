-- uses: bronze_rows
WITH batches AS (
    SELECT table_name, loaded_at, source_file, count(*) AS row_count,
        list(content ORDER BY content) AS contents
    FROM bronze_rows GROUP BY ALL
)
SELECT
    table_name, loaded_at, source_file, row_count,
    first_value(loaded_at) OVER equal_batches AS original_loaded_at,
    first_value(source_file) OVER equal_batches AS original_file
FROM batches
WINDOW equal_batches AS (PARTITION BY table_name, contents ORDER BY loaded_at, source_file)
QUALIFY original_loaded_at < loaded_at
