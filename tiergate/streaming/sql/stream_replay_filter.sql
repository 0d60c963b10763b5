SELECT DISTINCT payment_id, order_id, method, paid_amount
FROM bronze_payments
