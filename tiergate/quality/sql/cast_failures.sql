-- uses: ranked_collectors, ranked_cards, ranked_orders, ranked_order_items, ranked_payments
-- uses: ranked_users, ranked_reviews, ranked_transactions
WITH sizes(table_name, column_name, row_count, filled, typed) AS (
    SELECT 'bronze_collectors', 'signup_date', count(*), count(signup_date),
        (SELECT count(signup_date) FROM ranked_collectors)
    FROM bronze_collectors
    UNION ALL
    SELECT 'bronze_cards', 'market_price', count(*), count(market_price),
        (SELECT count(market_price) FROM ranked_cards)
    FROM bronze_cards
    UNION ALL
    SELECT 'bronze_orders', 'order_ts', count(*), count(order_ts),
        (SELECT count(order_ts) FROM ranked_orders)
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_orders', 'amount', count(*), count(amount),
        (SELECT count(amount) FROM ranked_orders)
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', 'quantity', count(*), count(quantity),
        (SELECT count(quantity) FROM ranked_order_items)
    FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_payments', 'paid_amount', count(*), count(paid_amount),
        (SELECT count(paid_amount) FROM ranked_payments)
    FROM bronze_payments
    UNION ALL
    SELECT 'users_raw', 'signup_date', count(*), count(signup_date),
        (SELECT count(signup_date) FROM ranked_users)
    FROM users_raw
    UNION ALL
    SELECT 'reviews_raw', 'rating', count(*), count(rating),
        (SELECT count(rating) FROM ranked_reviews)
    FROM reviews_raw
    UNION ALL
    SELECT 'reviews_raw', 'created_at', count(*), count(created_at),
        (SELECT count(created_at) FROM ranked_reviews)
    FROM reviews_raw
    UNION ALL
    SELECT 'transactions_raw', 'transacted_at', count(*), count(transacted_at),
        (SELECT count(transacted_at) FROM ranked_transactions)
    FROM transactions_raw
    UNION ALL
    SELECT 'transactions_raw', 'amount', count(*), count(amount),
        (SELECT count(amount) FROM ranked_transactions)
    FROM transactions_raw
)
SELECT table_name, column_name, row_count, row_count - filled AS raw_nulls, filled - typed AS failures
FROM sizes
