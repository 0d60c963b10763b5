-- uses: ranked_transactions
SELECT
    sum(amount::DECIMAL(20, 2) * rate_to_usd) AS bronze_total,
    sum(amount::DECIMAL(20, 2) * rate_to_usd) FILTER (place = 1) AS gold_total,
    bronze_total - gold_total AS difference,
    coalesce(abs(difference) > 0.01, false) AS failed
FROM ranked_transactions JOIN fx_rates USING (currency)
