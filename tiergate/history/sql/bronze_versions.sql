-- uses: bronze_rows
SELECT
    *,
    dense_rank() OVER (PARTITION BY table_name ORDER BY loaded_at) - 1 AS version,
    row_number() OVER (PARTITION BY table_name, id ORDER BY loaded_at) AS occurrence,
    min(loaded_at) OVER (PARTITION BY table_name, id) AS first_loaded_at
FROM bronze_rows
