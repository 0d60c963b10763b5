-- uses: daily_revenue_enriched
WITH reviews_then AS (
    SELECT *, if(review_text <> '', 2, 1) AS weight FROM ranked_reviews WHERE loaded_at < '2024-05-01'
    QUALIFY place = min(place) OVER (PARTITION BY review_id)
),
transactions_then AS (
    SELECT * FROM ranked_transactions WHERE loaded_at < '2024-05-01'
    QUALIFY place = min(place) OVER (PARTITION BY transaction_id)
),
scores_then AS (
    SELECT user_id, sum(weight * rating) / sum(weight) AS weighted_rating
    FROM reviews_then
    WHERE rating BETWEEN 1 AND 5
        AND user_id IN (SELECT user_id FROM users_raw WHERE _ingested_at < '2024-05-01 00:00:00+00')
    GROUP BY user_id
),
stored AS (
    SELECT
        transacted_at::DATE::TIMESTAMP AS revenue_date,
        count(DISTINCT transaction_id) AS orders,
        sum(amount::DECIMAL(20, 2) * rate_to_usd)::DECIMAL(33, 8) AS gross_revenue,
        avg(weighted_rating) AS avg_rating_that_day
    FROM transactions_then JOIN fx_rates USING (currency) LEFT JOIN scores_then USING (user_id)
    GROUP BY revenue_date
),
recomputed AS (
    SELECT * FROM daily_revenue_enriched
    WHERE revenue_date >= (SELECT max(revenue_date) FROM stored)
        OR (SELECT max(revenue_date) FROM stored) IS NULL
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM stored ANTI JOIN recomputed ON stored.revenue_date IS NOT DISTINCT FROM recomputed.revenue_date
