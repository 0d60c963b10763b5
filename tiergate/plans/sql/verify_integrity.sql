-- uses: stg_users, stg_reviews, user_sessions, daily_revenue_enriched, revenue_conserved
WITH measured(stage, kind, table_name, column_name, failures) AS (
    SELECT 'silver', 'unique', 'stg_reviews', 'review_id', count(review_id)
    FROM (SELECT review_id FROM stg_reviews GROUP BY review_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'silver', 'not_null', 'stg_reviews', 'review_id', count(*)
    FROM stg_reviews WHERE review_id IS NULL
    UNION ALL
    SELECT 'silver', 'not_null', 'stg_reviews', 'user_id', count(*)
    FROM stg_reviews WHERE user_id IS NULL
    UNION ALL
    SELECT 'silver', 'relationships', 'stg_reviews', 'user_id', count(user_id)
    FROM stg_reviews ANTI JOIN stg_users USING (user_id)
    UNION ALL
    SELECT 'silver', 'accepted_values', 'stg_reviews', 'rating', count(*)
    FROM stg_reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'silver', 'unique', 'stg_transactions', 'transaction_id', count(transaction_id)
    FROM (SELECT transaction_id FROM stg_transactions GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'silver', 'not_null', 'stg_transactions', 'transaction_id', count(*)
    FROM stg_transactions WHERE transaction_id IS NULL
    UNION ALL
    SELECT 'silver', 'relationships', 'stg_transactions', 'user_id', count(user_id)
    FROM stg_transactions ANTI JOIN stg_users USING (user_id)
    UNION ALL
    SELECT 'intermediate', 'relationships', 'user_sessions', 'user_id', count(user_id)
    FROM user_sessions ANTI JOIN stg_users USING (user_id)
    UNION ALL
    SELECT 'intermediate', 'accepted_range', 'user_sessions', 'session_revenue', count(*)
    FROM user_sessions WHERE session_revenue < 0
    UNION ALL
    SELECT 'gold', 'unique', 'daily_revenue_enriched', 'revenue_date', count(revenue_date)
    FROM (SELECT revenue_date FROM daily_revenue_enriched GROUP BY revenue_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold', 'not_null', 'daily_revenue_enriched', 'revenue_date', count(*)
    FROM daily_revenue_enriched WHERE revenue_date IS NULL
    UNION ALL
    SELECT 'gold', 'accepted_range', 'daily_revenue_enriched', 'gross_revenue', count(*)
    FROM daily_revenue_enriched WHERE gross_revenue < 0
    UNION ALL
    SELECT 'singular', 'revenue_conserved', 'daily_revenue_enriched', 'gross_revenue', failed::BIGINT
    FROM revenue_conserved
    UNION ALL
    SELECT 'singular', 'rows_conserved', 'stg_reviews', 'review_id',
        (count(DISTINCT review_id) <> (SELECT count(*) FROM stg_reviews))::BIGINT
    FROM reviews_raw
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM measured
