-- uses: fx_normalized
SELECT
    transacted_at::DATE AS revenue_date,
    currency,
    count(*) AS transactions,
    coalesce(sum(amount_usd), 0)::DECIMAL(33, 8) AS revenue_usd
FROM fx_normalized
GROUP BY revenue_date, currency
