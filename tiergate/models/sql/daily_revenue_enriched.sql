-- uses: fx_normalized, review_scores
SELECT
    transacted_at::DATE::TIMESTAMP AS revenue_date,
    count(DISTINCT transaction_id) AS orders,
    sum(amount_usd)::DECIMAL(33, 8) AS gross_revenue,
    avg(weighted_rating) AS avg_rating_that_day
FROM fx_normalized LEFT JOIN review_scores USING (user_id)
GROUP BY revenue_date
