WITH typed AS (
    SELECT
        card_id,
        card_name,
        set_name,
        card_number,
        rarity,
        card_type,
        try_cast(market_price::VARCHAR AS DECIMAL(10, 2)) AS market_price,
        _loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM bronze_cards
)
SELECT *, row_number() OVER (
    PARTITION BY card_id
    ORDER BY loaded_at DESC, card_name DESC, set_name DESC, card_number DESC, rarity DESC, card_type DESC,
        market_price DESC
) AS place
FROM typed
