-- uses: ranked_transactions
WITH seen AS (
    SELECT DISTINCT transaction_id, user_id, transacted_at FROM ranked_transactions
    WHERE user_id IS NOT NULL AND transacted_at IS NOT NULL
),
gaps AS (
    SELECT *,
        epoch(transacted_at - lag(transacted_at) OVER (PARTITION BY user_id ORDER BY transacted_at)) AS gap
    FROM seen
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY transacted_at) AS session_id
    FROM gaps
)
SELECT user_id, min(transacted_at) AS session_start, max(transacted_at) AS session_end, count(*) AS events
FROM numbered
GROUP BY user_id, session_id
