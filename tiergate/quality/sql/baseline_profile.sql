-- uses: silver_cells
WITH declared(table_name, column_name) AS (
    SELECT 'silver_collectors',
        unnest(['collector_id', 'handle', 'email', 'state', 'signup_date'])
    UNION ALL
    SELECT 'silver_shops',
        unnest(['shop_id', 'shop_name', 'city', 'state'])
    UNION ALL
    SELECT 'silver_cards',
        unnest(['card_id', 'card_name', 'set_name', 'card_number', 'rarity', 'card_type', 'market_price'])
    UNION ALL
    SELECT 'silver_orders',
        unnest(['order_id', 'collector_id', 'shop_id', 'order_ts', 'amount', 'status'])
    UNION ALL
    SELECT 'silver_order_items',
        unnest(['order_item_id', 'order_id', 'card_id', 'quantity', 'condition'])
    UNION ALL
    SELECT 'silver_payments',
        unnest(['payment_id', 'order_id', 'method', 'paid_amount'])
),
counts AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM silver_cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
