-- uses: ranked_order_items
SELECT order_item_id, order_id, card_id, quantity, condition, loaded_at AS last_loaded_at
FROM ranked_order_items
WHERE place = 1
