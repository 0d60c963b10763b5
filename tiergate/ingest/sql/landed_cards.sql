-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'card_id', '^ *[+-]?\d+ *$') AS BIGINT) AS card_id,
    fields ->> 'card_name' AS card_name,
    fields ->> 'set_name' AS set_name,
    fields ->> 'card_number' AS card_number,
    fields ->> 'rarity' AS rarity,
    fields ->> 'card_type' AS card_type,
    try_cast(fields ->> 'market_price' AS DOUBLE) AS market_price,
    now() AS _loaded_at
FROM landing_rows
WHERE folder = 'cards'
