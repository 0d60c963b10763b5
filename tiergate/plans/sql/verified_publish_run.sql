-- uses: landed_users as users_raw, landed_reviews as reviews_raw
-- uses: landed_transactions as transactions_raw
-- uses: daily_revenue_enriched, verify_integrity
SELECT
    *,
    (SELECT count(*) FROM verify_integrity WHERE status = 'fail') AS checks_failed,
    (SELECT bool_and(status = 'pass') FROM verify_integrity) AS published
FROM daily_revenue_enriched
