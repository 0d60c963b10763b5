WITH typed AS (
    SELECT
        user_id,
        user_name,
        country,
        verified,
        CASE WHEN regexp_full_match(signup_date, ' *\d{4}-\d\d-\d\d *') AND signup_date NOT LIKE '%0000-%'
             THEN try_cast(signup_date AS DATE) END AS signup_date,
        _ingested_at AT TIME ZONE 'UTC' AS loaded_at
    FROM users_raw
)
SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY loaded_at DESC, user_name DESC, country DESC, verified DESC, signup_date DESC
) AS place
FROM typed
