-- uses: foreign_key_values
SELECT table_name, child_id AS id, CASE
    WHEN child_id IS NULL THEN 'null_id'
    WHEN bool_or(is_orphan) THEN 'orphan'
    WHEN bool_or(column_name = 'order_id' AND parent_id IN (
        SELECT child_id FROM foreign_key_values WHERE table_name = 'silver_orders' AND is_orphan
    )) THEN 'parent_quarantined'
END AS reason
FROM foreign_key_values
GROUP BY table_name, child_id
HAVING reason IS NOT NULL
