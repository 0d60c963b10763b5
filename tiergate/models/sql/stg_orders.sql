-- uses: silver_orders
SELECT order_id, collector_id, order_ts, order_ts::DATE AS order_date, amount, status
FROM silver_orders
