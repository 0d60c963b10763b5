-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'payment_id', '^ *[+-]?\d+ *$') AS BIGINT) AS payment_id,
    try_cast(regexp_extract(fields ->> 'order_id', '^ *[+-]?\d+ *$') AS BIGINT) AS order_id,
    fields ->> 'method' AS method,
    try_cast(fields ->> 'paid_amount' AS DOUBLE) AS paid_amount,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'payments'
