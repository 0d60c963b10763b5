-- uses: landing_fields, declared_fields
SELECT
    folder,
    field_name,
    CASE
        WHEN count(DISTINCT json_type) = 1 THEN min(json_type)
        WHEN bool_and(json_type IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(json_type) AS value_count,
    count(*) FILTER (json_type = 'string') AS string_count,
    count(declared_type) > 0 AS expected
FROM landing_fields LEFT JOIN declared_fields USING (folder, field_name)
WHERE folder IN (SELECT folder FROM declared_fields)
GROUP BY folder, field_name
