-- uses: landing_rows
SELECT r.folder, r.file_name, r.row_id, f.key AS field_name, CASE
    WHEN f.type IN ('BIGINT', 'UBIGINT') AND try_cast(f.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN f.type = 'VARCHAR' THEN 'string'
    WHEN f.type = 'OBJECT' THEN 'struct'
    WHEN f.type IN ('BOOLEAN', 'ARRAY') THEN lower(f.type)
    WHEN f.type <> 'NULL' THEN 'double'
END AS json_type
FROM (SELECT *, row_number() OVER () AS row_id FROM landing_rows) r, json_each(r.fields) f
