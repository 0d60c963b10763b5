WITH typed AS (
    SELECT
        try_cast(order_id AS BIGINT) AS order_id,
        collector_id,
        shop_id,
        CASE WHEN regexp_full_match(order_ts, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            AND order_ts NOT LIKE '%0000-%'
             THEN try_strptime(trim(order_ts), '%Y-%m-%d %H:%M:%S') END AS order_ts,
        try_cast(amount::VARCHAR AS DECIMAL(10, 2)) AS amount,
        status,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_orders
)
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, collector_id DESC, shop_id DESC, order_ts DESC, amount DESC, status DESC
) AS place
FROM typed
