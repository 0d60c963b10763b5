-- uses: silver_orders
SELECT * FROM silver_orders
