-- uses: silver_collectors, silver_shops, silver_cards, silver_orders, silver_order_items, silver_payments
SELECT * FROM (
    SELECT 'silver_orders', 'collector_id', c.order_id, c.collector_id,
        c.collector_id IS NOT NULL AND p.collector_id IS NULL
    FROM silver_orders c LEFT JOIN silver_collectors p ON p.collector_id = c.collector_id
    UNION ALL
    SELECT 'silver_orders', 'shop_id', c.order_id, c.shop_id, c.shop_id IS NOT NULL AND p.shop_id IS NULL
    FROM silver_orders c LEFT JOIN silver_shops p ON p.shop_id = c.shop_id
    UNION ALL
    SELECT 'silver_order_items', 'order_id', c.order_item_id, c.order_id,
        c.order_id IS NOT NULL AND p.order_id IS NULL
    FROM silver_order_items c LEFT JOIN silver_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'silver_order_items', 'card_id', c.order_item_id, c.card_id,
        c.card_id IS NOT NULL AND p.card_id IS NULL
    FROM silver_order_items c LEFT JOIN silver_cards p ON p.card_id = c.card_id
    UNION ALL
    SELECT 'silver_payments', 'order_id', c.payment_id, c.order_id,
        c.order_id IS NOT NULL AND p.order_id IS NULL
    FROM silver_payments c LEFT JOIN silver_orders p ON p.order_id = c.order_id
) AS keys(table_name, column_name, child_id, parent_id, is_orphan)
