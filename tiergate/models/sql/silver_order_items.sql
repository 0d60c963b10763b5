-- uses: ranked_order_items
SELECT order_item_id, order_id, card_id, quantity, condition
FROM ranked_order_items
WHERE place = 1
