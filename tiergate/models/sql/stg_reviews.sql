-- uses: ranked_reviews
SELECT review_id, user_id, rating, review_text, created_at
FROM ranked_reviews
WHERE place = 1
