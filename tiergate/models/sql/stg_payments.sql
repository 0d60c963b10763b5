-- uses: silver_payments
SELECT payment_id, order_id, method, paid_amount
FROM silver_payments
