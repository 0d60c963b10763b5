-- uses: stg_transactions
SELECT t.*, (amount::DECIMAL(20, 2) * rate_to_usd)::DECIMAL(23, 8) AS amount_usd
FROM stg_transactions t JOIN fx_rates r ON r.currency = t.currency
