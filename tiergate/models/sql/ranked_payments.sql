WITH typed AS (
    SELECT
        payment_id,
        order_id,
        method,
        try_cast(paid_amount::VARCHAR AS DECIMAL(10, 2)) AS paid_amount,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_payments
)
SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY loaded_at DESC, order_id DESC, method DESC, paid_amount DESC
) AS place
FROM typed
