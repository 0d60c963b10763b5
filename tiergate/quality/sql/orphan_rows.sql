-- uses: foreign_key_values
SELECT table_name, column_name, child_id, parent_id AS missing_id
FROM foreign_key_values
WHERE is_orphan
