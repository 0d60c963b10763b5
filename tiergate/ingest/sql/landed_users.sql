-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'user_id', '^ *[+-]?\d+ *$') AS BIGINT) AS user_id,
    fields ->> 'user_name' AS user_name,
    fields ->> 'country' AS country,
    try_cast(fields ->> 'verified' AS BOOLEAN) AS verified,
    fields ->> 'signup_date' AS signup_date,
    now() AS _ingested_at
FROM landing_rows
WHERE folder = 'users'
