-- uses: ranked_users
SELECT user_id, user_name, country, verified, signup_date
FROM ranked_users
WHERE place = 1
