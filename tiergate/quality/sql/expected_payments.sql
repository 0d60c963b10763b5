-- uses: silver_orders
SELECT order_id, amount AS expected_amount
FROM silver_orders
WHERE order_id IS NOT NULL AND status IN ('completed', 'shipped', 'returned')
