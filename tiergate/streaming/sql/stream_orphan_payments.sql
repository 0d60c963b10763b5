SELECT DISTINCT p.payment_id, p.order_id, p._loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM bronze_payments p
ANTI JOIN bronze_orders o ON o.order_id = p.order_id AND o._loaded_at <= p._loaded_at + INTERVAL 24 HOUR
WHERE p.order_id IS NOT NULL
