-- uses: silver_cards, silver_order_items, silver_orders
WITH cards AS (
    SELECT card_id, market_price, avg(market_price) OVER (PARTITION BY set_name, rarity) AS peer_price
    FROM silver_cards WHERE card_id IS NOT NULL
),
sold AS (
    SELECT * FROM silver_order_items JOIN silver_orders USING (order_id)
    WHERE quantity > 0 AND status IN ('completed', 'shipped', 'returned')
)
SELECT
    card_id, market_price, peer_price,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT collector_id) AS collectors,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (status = 'returned'), 0)::BIGINT AS returned_units,
    max(order_ts)::DATE AS last_order_date
FROM cards LEFT JOIN sold USING (card_id)
GROUP BY card_id, market_price, peer_price
