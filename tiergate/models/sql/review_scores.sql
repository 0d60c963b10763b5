-- uses: stg_reviews
WITH weighted AS (
    SELECT user_id, rating, if(review_text <> '', 2, 1) AS weight
    FROM stg_reviews
    WHERE rating BETWEEN 1 AND 5 AND user_id IN (SELECT user_id FROM users_raw)
)
SELECT
    user_id,
    count(*) AS reviews,
    sum(weight)::BIGINT AS total_weight,
    sum(weight * rating) / sum(weight) AS weighted_rating
FROM weighted
GROUP BY user_id
