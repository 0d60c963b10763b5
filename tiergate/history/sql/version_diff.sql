-- uses: silver_orders
WITH past AS (
    SELECT * FROM ranked_orders WHERE loaded_at <= '2024-03-18 12:00:00'
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
)
SELECT
    b.order_id,
    if(a.place IS NULL, 'added', 'updated') AS change,
    if(a.place IS NULL, NULL, concat_ws(',',
        if(a.collector_id IS DISTINCT FROM b.collector_id, 'collector_id', NULL),
        if(a.shop_id IS DISTINCT FROM b.shop_id, 'shop_id', NULL),
        if(a.order_ts IS DISTINCT FROM b.order_ts, 'order_ts', NULL),
        if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
        if(a.status IS DISTINCT FROM b.status, 'status', NULL)
    )) AS changed_columns,
    a.amount AS old_amount,
    b.amount AS new_amount,
    a.status AS old_status,
    b.status AS new_status
FROM silver_orders b LEFT JOIN past a ON a.order_id IS NOT DISTINCT FROM b.order_id
WHERE changed_columns IS DISTINCT FROM ''
