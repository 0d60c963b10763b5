-- uses: landed_users, landed_reviews, landed_transactions
WITH stored(source, rows_before, loads) AS (
    SELECT 'users', count(*), count(DISTINCT _ingested_at) FROM users_raw
    UNION ALL
    SELECT 'reviews', count(*), count(DISTINCT _ingested_at) FROM reviews_raw
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT _ingested_at) FROM transactions_raw
),
added(source, rows_added, ids_added, values_added) AS (
    SELECT 'users', count(*), count(DISTINCT user_id),
        count(user_id) + count(user_name) + count(country) + count(verified) + count(signup_date)
    FROM landed_users
    UNION ALL
    SELECT 'reviews', count(*), count(DISTINCT review_id),
        count(review_id) + count(user_id) + count(rating) + count(review_text) + count(created_at)
    FROM landed_reviews
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT transaction_id),
        count(transaction_id) + count(user_id) + count(transacted_at) + count(amount) + count(currency)
    FROM landed_transactions
)
SELECT
    source, rows_before, rows_added, rows_before + rows_added AS rows_after, ids_added, values_added,
    loads + least(rows_added, 1) AS loads_after
FROM stored JOIN added USING (source)
