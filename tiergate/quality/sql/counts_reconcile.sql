-- uses: silver_collectors, silver_shops, silver_cards, silver_orders, silver_order_items, silver_payments
WITH sizes(entity, bronze_rows, silver_rows) AS (
    SELECT 'collectors', (SELECT count(*) FROM bronze_collectors), (SELECT count(*) FROM silver_collectors)
    UNION ALL
    SELECT 'shops', (SELECT count(*) FROM bronze_shops), (SELECT count(*) FROM silver_shops)
    UNION ALL
    SELECT 'cards', (SELECT count(*) FROM bronze_cards), (SELECT count(*) FROM silver_cards)
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM bronze_orders), (SELECT count(*) FROM silver_orders)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM bronze_order_items), (SELECT count(*) FROM silver_order_items)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM bronze_payments), (SELECT count(*) FROM silver_payments)
)
SELECT
    *,
    bronze_rows / nullif(silver_rows, 0) AS ratio,
    CASE
        WHEN silver_rows = 0 OR silver_rows > bronze_rows THEN 'fail'
        WHEN ratio >= 1.5 THEN 'warn'
        ELSE 'pass'
    END AS status,
    if(status = 'pass', 0, abs(bronze_rows - silver_rows)) AS failures
FROM sizes
