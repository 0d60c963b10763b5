-- uses: ranked_payments
SELECT payment_id, order_id, method, paid_amount
FROM ranked_payments
WHERE place = 1
