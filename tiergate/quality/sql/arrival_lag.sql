-- uses: ranked_orders, ranked_reviews, ranked_transactions
WITH lags(table_name, lag) AS (
    SELECT 'bronze_orders', loaded_at::DATE - order_ts::DATE FROM ranked_orders
    UNION ALL
    SELECT 'reviews_raw', loaded_at::DATE - created_at::DATE FROM ranked_reviews
    UNION ALL
    SELECT 'transactions_raw', loaded_at::DATE - transacted_at::DATE FROM ranked_transactions
)
SELECT
    table_name,
    lag::INTEGER AS lag_days,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY table_name ORDER BY lag)
        / sum(count(*)) OVER (PARTITION BY table_name) AS covered_share
FROM lags
WHERE lag IS NOT NULL
GROUP BY table_name, lag
