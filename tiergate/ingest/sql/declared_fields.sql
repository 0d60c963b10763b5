SELECT folder, names[1] AS key_name, unnest(names) AS field_name, unnest(types) AS declared_type
FROM (
    VALUES
        ('collectors',
            ['collector_id', 'handle', 'email', 'state', 'signup_date'],
            ['bigint', 'string', 'string', 'string', 'string']),
        ('shops',
            ['shop_id', 'shop_name', 'city', 'state'],
            ['bigint', 'string', 'string', 'string']),
        ('cards',
            ['card_id', 'card_name', 'set_name', 'card_number', 'rarity', 'card_type', 'market_price'],
            ['bigint', 'string', 'string', 'string', 'string', 'string', 'double']),
        ('orders',
            ['order_id', 'collector_id', 'shop_id', 'order_ts', 'amount', 'status'],
            ['bigint', 'bigint', 'bigint', 'string', 'double', 'string']),
        ('order_items',
            ['order_item_id', 'order_id', 'card_id', 'quantity', 'condition'],
            ['bigint', 'bigint', 'bigint', 'bigint', 'string']),
        ('payments',
            ['payment_id', 'order_id', 'method', 'paid_amount'],
            ['bigint', 'bigint', 'string', 'double']),
        ('users',
            ['user_id', 'user_name', 'country', 'verified', 'signup_date'],
            ['bigint', 'string', 'string', 'boolean', 'string']),
        ('reviews',
            ['review_id', 'user_id', 'rating', 'review_text', 'created_at'],
            ['bigint', 'bigint', 'string', 'string', 'string']),
        ('transactions',
            ['transaction_id', 'user_id', 'transacted_at', 'amount', 'currency'],
            ['bigint', 'bigint', 'string', 'double', 'string'])
) AS entities(folder, names, types)
