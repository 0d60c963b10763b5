-- uses: landing_files, bronze_table_names
WITH sizes AS (
    SELECT entity, count(file_name) AS files, coalesce(sum(row_count), 0)::BIGINT AS row_count
    FROM bronze_table_names LEFT JOIN landing_files ON folder = entity
    GROUP BY entity
)
SELECT
    *,
    CASE WHEN files = 0 THEN 'missing' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status,
    min(row_count) OVER () > 0 AS released
FROM sizes
