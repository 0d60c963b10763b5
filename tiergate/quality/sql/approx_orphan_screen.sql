WITH children(table_name, order_id) AS (
    SELECT 'bronze_order_items', order_id FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_payments', order_id FROM bronze_payments
)
SELECT table_name, order_id, count(*) AS row_count
FROM children ANTI JOIN bronze_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY table_name, order_id
