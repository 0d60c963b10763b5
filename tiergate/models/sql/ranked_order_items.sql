WITH typed AS (
    SELECT
        order_item_id,
        order_id,
        card_id,
        try_cast(quantity AS INTEGER) AS quantity,
        condition,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_order_items
)
SELECT *, row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY loaded_at DESC, order_id DESC, card_id DESC, quantity DESC, condition DESC
) AS place
FROM typed
