-- uses: ranked_orders
SELECT order_id, collector_id, shop_id, order_ts, amount, status
FROM ranked_orders
WHERE place = 1
