-- uses: silver_collectors, silver_shops, silver_cards, silver_orders, silver_order_items, silver_payments
-- uses: stg_users, stg_reviews, stg_transactions
WITH sizes(table_name, raw_rows, keyed_rows, distinct_ids, clean_rows) AS (
    SELECT 'bronze_collectors', count(*), count(collector_id), count(DISTINCT collector_id),
        (SELECT count(*) FROM silver_collectors)
    FROM bronze_collectors
    UNION ALL
    SELECT 'bronze_shops', count(*), count(shop_id), count(DISTINCT shop_id),
        (SELECT count(*) FROM silver_shops)
    FROM bronze_shops
    UNION ALL
    SELECT 'bronze_cards', count(*), count(card_id), count(DISTINCT card_id),
        (SELECT count(*) FROM silver_cards)
    FROM bronze_cards
    UNION ALL
    SELECT 'bronze_orders', count(*), count(order_id), count(DISTINCT order_id),
        (SELECT count(*) FROM silver_orders)
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', count(*), count(order_item_id), count(DISTINCT order_item_id),
        (SELECT count(*) FROM silver_order_items)
    FROM bronze_order_items
    UNION ALL
    SELECT 'bronze_payments', count(*), count(payment_id), count(DISTINCT payment_id),
        (SELECT count(*) FROM silver_payments)
    FROM bronze_payments
    UNION ALL
    SELECT 'users_raw', count(*), count(user_id), count(DISTINCT user_id),
        (SELECT count(*) FROM stg_users)
    FROM users_raw
    UNION ALL
    SELECT 'reviews_raw', count(*), count(review_id), count(DISTINCT review_id),
        (SELECT count(*) FROM stg_reviews)
    FROM reviews_raw
    UNION ALL
    SELECT 'transactions_raw', count(*), count(transaction_id), count(DISTINCT transaction_id),
        (SELECT count(*) FROM stg_transactions)
    FROM transactions_raw
)
SELECT
    table_name, raw_rows, raw_rows - keyed_rows AS null_id_rows, distinct_ids, clean_rows,
    raw_rows - clean_rows AS removed_rows,
    clean_rows = distinct_ids AS conserved
FROM sizes
