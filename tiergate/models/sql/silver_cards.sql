-- uses: ranked_cards
SELECT card_id, card_name, set_name, card_number, rarity, card_type, market_price
FROM ranked_cards
WHERE place = 1
