-- uses: landing_rows
SELECT
    fields ->> 'order_id' AS order_id, -- As received, which is how the gate checks it.
    try_cast(regexp_extract(fields ->> 'collector_id', '^ *[+-]?\d+ *$') AS BIGINT) AS collector_id,
    try_cast(regexp_extract(fields ->> 'shop_id', '^ *[+-]?\d+ *$') AS BIGINT) AS shop_id,
    fields ->> 'order_ts' AS order_ts,
    try_cast(fields ->> 'amount' AS DOUBLE) AS amount,
    fields ->> 'status' AS status,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'orders'
