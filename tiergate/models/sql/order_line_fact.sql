-- uses: silver_order_items, silver_orders, silver_cards, silver_shops, silver_collectors
SELECT
    l.order_item_id, l.order_id, l.card_id, l.quantity,
    o.order_ts::DATE AS order_date, o.status,
    c.card_name, c.rarity, s.shop_name, b.state AS collector_state,
    l.quantity * c.market_price::DECIMAL(21, 2) AS market_value
FROM silver_order_items l
LEFT JOIN silver_orders o ON o.order_id = l.order_id
LEFT JOIN silver_cards c ON c.card_id = l.card_id
LEFT JOIN silver_shops s ON s.shop_id = o.shop_id
LEFT JOIN silver_collectors b ON b.collector_id = o.collector_id
