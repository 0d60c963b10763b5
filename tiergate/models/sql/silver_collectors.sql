-- uses: ranked_collectors
SELECT collector_id, handle, email, state, signup_date
FROM ranked_collectors
WHERE place = 1
