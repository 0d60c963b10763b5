-- uses: ranked_orders
SELECT
    order_id, collector_id, shop_id, order_ts, amount, status,
    min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at,
    max(loaded_at) OVER (PARTITION BY order_id) AS last_loaded_at
FROM ranked_orders
QUALIFY place = 1
