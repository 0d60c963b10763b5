-- uses: bronze_rows
WITH children(table_name, column_name, parent_table, id, _loaded_at) AS (
    SELECT 'bronze_orders', 'collector_id', 'bronze_collectors', collector_id, _loaded_at FROM bronze_orders
    UNION ALL
    SELECT 'bronze_orders', 'shop_id', 'bronze_shops', shop_id, _loaded_at FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', 'order_id', 'bronze_orders', order_id, _loaded_at FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_order_items', 'card_id', 'bronze_cards', card_id, _loaded_at FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_payments', 'order_id', 'bronze_orders', order_id, _loaded_at FROM bronze_payments
),
parents AS (
    SELECT table_name AS parent_table, id, min(loaded_at)::DATE AS arrived FROM bronze_rows GROUP BY ALL
),
waits AS (
    SELECT table_name, column_name, (_loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, arrived
    FROM children LEFT JOIN parents USING (parent_table, id)
    WHERE id IS NOT NULL
)
SELECT
    table_name, column_name, load_date,
    count(*) AS child_rows,
    count(*) FILTER (arrived > load_date) AS late_rows,
    count(*) FILTER (arrived IS NULL) AS missing_rows,
    (max(arrived - load_date) FILTER (arrived > load_date))::INTEGER AS max_wait_days
FROM waits
GROUP BY table_name, column_name, load_date
