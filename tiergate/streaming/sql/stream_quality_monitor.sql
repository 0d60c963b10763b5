WITH flagged AS (
    SELECT
        o._loaded_at AT TIME ZONE 'UTC' AS loaded_at,
        o.order_id,
        count(*) OVER (PARTITION BY o._loaded_at, o.order_id) > 1 AS repeated,
        o.collector_id IS NOT NULL
            AND NOT EXISTS (SELECT * FROM bronze_collectors c WHERE c.collector_id = o.collector_id) AS orphan
    FROM bronze_orders o
)
SELECT
    loaded_at,
    count(*) AS row_count,
    count(*) FILTER (order_id IS NULL) AS null_ids,
    count(DISTINCT order_id) FILTER (repeated) AS duplicated_ids,
    count(*) FILTER (orphan) AS orphan_rows,
    CASE
        WHEN orphan_rows > 0.015 * row_count THEN 'fail'
        WHEN orphan_rows > 0 THEN 'warn'
        ELSE 'pass'
    END AS orphan_status
FROM flagged
GROUP BY loaded_at
