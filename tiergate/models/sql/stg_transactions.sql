-- uses: ranked_transactions
SELECT transaction_id, user_id, transacted_at, amount, currency
FROM ranked_transactions
WHERE place = 1
