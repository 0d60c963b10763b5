-- uses: silver_orders, silver_payments
WITH balances AS (
    SELECT
        o.order_id,
        coalesce(o.status IN ('completed', 'shipped', 'returned'), false) AS payable,
        if(payable, o.amount, 0)::DECIMAL(10, 2) AS expected_amount,
        count(p.order_id) AS payments,
        coalesce(sum(p.paid_amount), 0)::DECIMAL(20, 2) AS paid_total
    FROM silver_orders o LEFT JOIN silver_payments p ON p.order_id = o.order_id
    WHERE o.order_id IS NOT NULL
    GROUP BY o.order_id, o.status, o.amount
)
SELECT order_id, expected_amount, payments, paid_total, CASE
    WHEN NOT payable AND payments > 0 THEN 'unexpected'
    WHEN payable AND payments = 0 THEN 'unpaid'
    WHEN expected_amount IS NULL THEN 'unknown_amount'
    WHEN paid_total > expected_amount + 0.01 THEN 'overpaid'
    WHEN paid_total < expected_amount - 0.01 THEN 'underpaid'
END AS issue
FROM balances
WHERE issue IS NOT NULL
