WITH typed AS (
    SELECT
        shop_id,
        shop_name,
        city,
        state,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_shops
)
SELECT *, row_number() OVER (
    PARTITION BY shop_id
    ORDER BY loaded_at DESC, shop_name DESC, city DESC, state DESC
) AS place
FROM typed
