-- uses: landing_rows
SELECT
    try_cast(regexp_extract(fields ->> 'review_id', '^ *[+-]?\d+ *$') AS BIGINT) AS review_id,
    try_cast(regexp_extract(fields ->> 'user_id', '^ *[+-]?\d+ *$') AS BIGINT) AS user_id,
    fields ->> 'rating' AS rating,
    fields ->> 'review_text' AS review_text,
    fields ->> 'created_at' AS created_at,
    now() AS _ingested_at
FROM landing_rows
WHERE folder = 'reviews'
