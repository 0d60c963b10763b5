-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'transaction_id', '^ *[+-]?\d+ *$') AS BIGINT) AS transaction_id,
    try_cast(regexp_extract(fields ->> 'user_id', '^ *[+-]?\d+ *$') AS BIGINT) AS user_id,
    fields ->> 'transacted_at' AS transacted_at,
    try_cast(fields ->> 'amount' AS DOUBLE) AS amount,
    fields ->> 'currency' AS currency,
    now() AS _ingested_at
FROM landing_rows
WHERE folder = 'transactions'
