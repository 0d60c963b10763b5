-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'order_item_id', '^ *[+-]?\d+ *$') AS BIGINT) AS order_item_id,
    try_cast(regexp_extract(fields ->> 'order_id', '^ *[+-]?\d+ *$') AS BIGINT) AS order_id,
    try_cast(regexp_extract(fields ->> 'card_id', '^ *[+-]?\d+ *$') AS BIGINT) AS card_id,
    try_cast(regexp_extract(fields ->> 'quantity', '^ *[+-]?\d+ *$') AS BIGINT) AS quantity,
    fields ->> 'condition' AS condition,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'order_items'
