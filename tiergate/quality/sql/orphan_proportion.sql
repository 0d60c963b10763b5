-- uses: foreign_key_values
WITH limits(table_name, column_name, allowed) AS (
    VALUES
        ('silver_orders', 'collector_id', 1.5),
        ('silver_orders', 'shop_id', 0),
        ('silver_order_items', 'order_id', 0),
        ('silver_order_items', 'card_id', 0.15),
        ('silver_payments', 'order_id', 0)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(is_orphan) AS total_rows,
    ((200000 * orphan_rows + total_rows) // nullif(2 * total_rows, 0) * 0.001)::DECIMAL(6, 3) AS orphan_pct,
    allowed::DECIMAL(6, 3) AS max_orphan_pct,
    100 * orphan_rows > allowed * total_rows AS failed
FROM limits LEFT JOIN foreign_key_values USING (table_name, column_name)
GROUP BY table_name, column_name, allowed
