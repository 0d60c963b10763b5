-- uses: stg_users, user_sessions
SELECT
    u.user_id,
    u.country,
    count(t.transacted_at) AS transactions,
    count(DISTINCT t.transacted_at::DATE) AS active_days,
    (SELECT count(*) FROM user_sessions s WHERE s.user_id = u.user_id) AS sessions,
    min(t.transacted_at) AS first_seen,
    max(t.transacted_at) AS last_seen,
    coalesce(sum(t.amount::DECIMAL(20, 2) * r.rate_to_usd), 0)::DECIMAL(33, 8) AS revenue_usd
FROM stg_users u
LEFT JOIN stg_transactions t ON t.user_id = u.user_id AND t.transacted_at IS NOT NULL
LEFT JOIN fx_rates r ON r.currency = t.currency
WHERE u.user_id IS NOT NULL
GROUP BY u.user_id, u.country
