-- uses: silver_cards, silver_orders, silver_order_items, silver_payments, stg_transactions
SELECT table_name, column_name, id, bad_value::DECIMAL(12, 2) AS bad_value FROM (
    SELECT 'silver_cards', 'market_price', card_id, market_price FROM silver_cards
    UNION ALL
    SELECT 'silver_orders', 'amount', order_id, amount FROM silver_orders
    UNION ALL
    SELECT 'silver_order_items', 'quantity', order_item_id, quantity FROM silver_order_items
    UNION ALL
    SELECT 'silver_payments', 'paid_amount', payment_id, paid_amount FROM silver_payments
    UNION ALL
    SELECT 'stg_transactions', 'amount', transaction_id, amount FROM stg_transactions
) AS checked(table_name, column_name, id, bad_value)
WHERE bad_value < 0
