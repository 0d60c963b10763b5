-- uses: stg_transactions
WITH gaps AS (
    SELECT *,
        epoch(transacted_at - lag(transacted_at) OVER (PARTITION BY user_id ORDER BY transacted_at)) AS gap
    FROM stg_transactions WHERE transacted_at IS NOT NULL
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY transacted_at) AS session_id
    FROM gaps
)
SELECT
    user_id, session_id,
    min(transacted_at) AS session_start,
    count(*) AS events,
    sum(amount)::DECIMAL(20, 2) AS session_revenue
FROM numbered
GROUP BY user_id, session_id
