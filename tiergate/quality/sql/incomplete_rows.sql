-- uses: silver_collectors, silver_shops, silver_cards, silver_orders, silver_order_items, silver_payments
SELECT * FROM (
    SELECT 'silver_collectors', collector_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT collector_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0'
        FROM silver_collectors)
    UNION ALL
    SELECT 'silver_shops', shop_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT shop_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0' FROM silver_shops)
    UNION ALL
    SELECT 'silver_cards', card_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT card_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0' FROM silver_cards)
    UNION ALL
    SELECT 'silver_orders', order_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT order_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0' FROM silver_orders)
    UNION ALL
    SELECT 'silver_order_items', order_item_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT order_item_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0'
        FROM silver_order_items)
    UNION ALL
    SELECT 'silver_payments', payment_id, concat_ws(',', *COLUMNS('^no_'))
    FROM (SELECT payment_id, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS 'no_\0' FROM silver_payments)
) AS checked(table_name, id, null_columns)
WHERE null_columns <> ''
