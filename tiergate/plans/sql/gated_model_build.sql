-- uses: verify_integrity, user_activity
WITH models(model, size, upstream) AS (
    SELECT 'stg_users', count(*), [] FROM stg_users
    UNION ALL
    SELECT 'stg_reviews', count(*), [] FROM stg_reviews
    UNION ALL
    SELECT 'stg_transactions', count(*), [] FROM stg_transactions
    UNION ALL
    SELECT 'user_sessions', count(*), ['stg_transactions'] FROM user_sessions
    UNION ALL
    SELECT 'fx_normalized', count(*), ['stg_transactions'] FROM fx_normalized
    UNION ALL
    SELECT 'review_scores', count(*), ['stg_reviews', 'stg_users'] FROM review_scores
    UNION ALL
    SELECT 'daily_revenue_enriched', count(*),
        ['fx_normalized', 'stg_transactions', 'review_scores', 'stg_reviews', 'stg_users']
    FROM daily_revenue_enriched
    UNION ALL
    SELECT 'user_activity', count(*), ['stg_users', 'user_sessions', 'fx_normalized', 'stg_transactions']
    FROM user_activity
),
failing AS (
    SELECT table_name FROM verify_integrity WHERE status = 'fail' AND stage <> 'singular'
),
with_status AS (
    SELECT
        model, size,
        EXISTS (SELECT * FROM failing WHERE list_contains(upstream, table_name)) AS skipped,
        (SELECT count(*) FROM failing WHERE table_name = model) AS own_failures
    FROM models
)
SELECT
    model,
    CASE WHEN skipped THEN 'skipped' WHEN own_failures > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(skipped, NULL, size) AS row_count,
    if(skipped, NULL, own_failures) AS failed_checks
FROM with_status
