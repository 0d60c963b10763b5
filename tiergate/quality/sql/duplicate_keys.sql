-- uses: bronze_rows
SELECT table_name, id, count(*) AS copies, count(DISTINCT loaded_at) AS loads,
    count(DISTINCT content) AS variants
FROM bronze_rows
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING copies > 1
