WITH typed AS (
    SELECT
        review_id,
        user_id,
        CASE WHEN regexp_full_match(rating, ' *[+-]?\d+ *') THEN try_cast(rating AS INTEGER) END AS rating,
        lower(trim(review_text, ' ')) AS review_text,
        CASE WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            AND created_at NOT LIKE '%0000-%'
             THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') END AS created_at,
        _ingested_at AT TIME ZONE 'UTC' AS loaded_at
    FROM reviews_raw
)
SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY loaded_at DESC, user_id DESC, rating DESC, review_text DESC, created_at DESC
) AS place
FROM typed
