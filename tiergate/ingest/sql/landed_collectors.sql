-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'collector_id', '^ *[+-]?\d+ *$') AS BIGINT) AS collector_id,
    fields ->> 'handle' AS handle,
    fields ->> 'email' AS email,
    fields ->> 'state' AS state,
    fields ->> 'signup_date' AS signup_date,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'collectors'
