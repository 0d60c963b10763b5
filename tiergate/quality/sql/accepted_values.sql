-- uses: stg_reviews, silver_orders, silver_order_items, silver_payments
SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_reviews', 'rating', rating::VARCHAR FROM stg_reviews
    WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'silver_orders', 'status', status FROM silver_orders
    WHERE status NOT IN ('completed', 'shipped', 'returned', 'cancelled')
    UNION ALL
    SELECT 'silver_order_items', 'condition', condition FROM silver_order_items
    WHERE condition NOT IN ('mint', 'light_wear', 'worn', 'heavy_wear', 'damaged')
    UNION ALL
    SELECT 'silver_payments', 'method', method FROM silver_payments
    WHERE method NOT IN ('card', 'wallet', 'voucher')
) AS offending(table_name, column_name, bad_value)
GROUP BY table_name, column_name, bad_value
