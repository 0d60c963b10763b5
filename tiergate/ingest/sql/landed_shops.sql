-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'shop_id', '^ *[+-]?\d+ *$') AS BIGINT) AS shop_id,
    fields ->> 'shop_name' AS shop_name,
    fields ->> 'city' AS city,
    fields ->> 'state' AS state,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'shops'
