-- uses: ranked_shops
SELECT shop_id, shop_name, city, state
FROM ranked_shops
WHERE place = 1
