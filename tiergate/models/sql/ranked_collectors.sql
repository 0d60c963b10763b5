WITH typed AS (
    SELECT
        collector_id,
        handle,
        email,
        state,
        CASE WHEN regexp_full_match(signup_date, ' *\d{4}-\d\d-\d\d *') AND signup_date NOT LIKE '%0000-%'
             THEN try_cast(signup_date AS DATE) END AS signup_date,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_collectors
)
SELECT *, row_number() OVER (
    PARTITION BY collector_id
    ORDER BY loaded_at DESC, handle DESC, email DESC, state DESC, signup_date DESC
) AS place
FROM typed
