WITH typed AS (
    SELECT
        transaction_id,
        user_id,
        CASE WHEN regexp_full_match(transacted_at, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            AND transacted_at NOT LIKE '%0000-%'
             THEN try_strptime(trim(transacted_at), '%Y-%m-%d %H:%M:%S') END AS transacted_at,
        try_cast(amount::VARCHAR AS DECIMAL(10, 2)) AS amount,
        currency,
        _ingested_at AT TIME ZONE 'UTC' AS loaded_at
    FROM transactions_raw
)
SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC, user_id DESC, transacted_at DESC, amount DESC, currency DESC
) AS place
FROM typed
