-- uses: orphan_proportion
SELECT
    table_name, column_name,
    ceil(orphan_rows * 1.5)::BIGINT AS fail_above,
    coalesce((orphan_rows * 150000 + total_rows - 1) // nullif(total_rows, 0), 0) * 0.001 AS max_orphan_pct,
    floor(total_rows * 0.8)::BIGINT AS min_rows,
    ceil(total_rows * 1.2)::BIGINT AS max_rows
FROM orphan_proportion
