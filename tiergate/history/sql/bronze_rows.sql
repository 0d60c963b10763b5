SELECT table_name, id, _loaded_at AT TIME ZONE 'UTC' AS loaded_at, source_file, content
FROM (
    SELECT 'bronze_collectors', collector_id, _loaded_at, _source_file,
        json_array(collector_id, handle, email, state, signup_date)::VARCHAR
    FROM bronze_collectors
    UNION ALL
    SELECT 'bronze_shops', shop_id, _loaded_at, _source_file,
        json_array(shop_id, shop_name, city, state)::VARCHAR
    FROM bronze_shops
    UNION ALL
    SELECT 'bronze_cards', card_id, _loaded_at, _source_file,
        json_array(card_id, card_name, set_name, card_number, rarity, card_type, market_price)::VARCHAR
    FROM bronze_cards
    UNION ALL
    SELECT 'bronze_orders', order_id, _loaded_at, _source_file,
        json_array(order_id, collector_id, shop_id, order_ts, amount, status)::VARCHAR
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', order_item_id, _loaded_at, _source_file,
        json_array(order_item_id, order_id, card_id, quantity, condition)::VARCHAR
    FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_payments', payment_id, _loaded_at, _source_file,
        json_array(payment_id, order_id, method, paid_amount)::VARCHAR
    FROM bronze_payments
) AS loaded(table_name, id, _loaded_at, source_file, content)
