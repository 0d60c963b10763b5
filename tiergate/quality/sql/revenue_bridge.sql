-- uses: ranked_payments, silver_orders
WITH sorted AS (
    SELECT p.place, p.paid_amount, CASE
        WHEN p.place > 1 THEN 'superseded'
        WHEN p.order_id IS NULL THEN 'no_order_id'
        WHEN o.order_id IS NULL THEN 'orphan'
        WHEN o.order_ts IS NULL THEN 'undated'
        ELSE 'reported'
    END AS bucket
    FROM ranked_payments p LEFT JOIN silver_orders o ON o.order_id = p.order_id
)
SELECT bucket, count(place) AS row_count, coalesce(sum(paid_amount), 0)::DECIMAL(20, 2) AS amount
FROM unnest(['superseded', 'no_order_id', 'orphan', 'undated', 'reported']) AS buckets(bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY bucket
