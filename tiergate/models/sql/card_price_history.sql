-- uses: ranked_cards
WITH per_load AS (
    SELECT * FROM ranked_cards WHERE card_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY card_id, loaded_at)
),
openings AS (
    SELECT * FROM per_load
    WINDOW card AS (PARTITION BY card_id ORDER BY loaded_at)
    QUALIFY row_number() OVER card = 1 OR market_price IS DISTINCT FROM lag(market_price) OVER card
)
SELECT
    card_id,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY card_id ORDER BY loaded_at) AS valid_to,
    market_price
FROM openings
