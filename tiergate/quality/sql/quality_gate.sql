-- uses: fct_daily_revenue, orphan_proportion
WITH first_columns(table_name, column_name, repeated, missing) AS (
    SELECT 'bronze_orders', 'order_id', count(order_id) FILTER (n > 1), sum(n) FILTER (order_id IS NULL)
    FROM (SELECT order_id, count(*) AS n FROM bronze_orders GROUP BY order_id)
    UNION ALL
    SELECT 'silver_collectors', 'collector_id', count(collector_id) FILTER (n > 1),
        sum(n) FILTER (collector_id IS NULL)
    FROM (SELECT collector_id, count(*) AS n FROM silver_collectors GROUP BY collector_id)
    UNION ALL
    SELECT 'silver_shops', 'shop_id', count(shop_id) FILTER (n > 1), sum(n) FILTER (shop_id IS NULL)
    FROM (SELECT shop_id, count(*) AS n FROM silver_shops GROUP BY shop_id)
    UNION ALL
    SELECT 'silver_cards', 'card_id', count(card_id) FILTER (n > 1), sum(n) FILTER (card_id IS NULL)
    FROM (SELECT card_id, count(*) AS n FROM silver_cards GROUP BY card_id)
    UNION ALL
    SELECT 'silver_orders', 'order_id', count(order_id) FILTER (n > 1), sum(n) FILTER (order_id IS NULL)
    FROM (SELECT order_id, count(*) AS n FROM silver_orders GROUP BY order_id)
    UNION ALL
    SELECT 'silver_order_items', 'order_item_id', count(order_item_id) FILTER (n > 1),
        sum(n) FILTER (order_item_id IS NULL)
    FROM (SELECT order_item_id, count(*) AS n FROM silver_order_items GROUP BY order_item_id)
    UNION ALL
    SELECT 'silver_payments', 'payment_id', count(payment_id) FILTER (n > 1),
        sum(n) FILTER (payment_id IS NULL)
    FROM (SELECT payment_id, count(*) AS n FROM silver_payments GROUP BY payment_id)
    UNION ALL
    SELECT 'fct_daily_revenue', 'order_date', count(order_date) FILTER (n > 1),
        sum(n) FILTER (order_date IS NULL)
    FROM (SELECT order_date, count(*) AS n FROM fct_daily_revenue GROUP BY order_date)
),
measured(kind, table_name, column_name, found) AS (
    SELECT 'unique', table_name, column_name, repeated FROM first_columns
    UNION ALL
    SELECT 'not_null', table_name, column_name, coalesce(missing, 0) FROM first_columns
    UNION ALL
    SELECT 'not_null', 'silver_collectors', 'email', count(*) - count(email) FROM silver_collectors
    UNION ALL
    SELECT 'not_null', 'fct_daily_revenue', 'revenue', count(*) - count(revenue) FROM fct_daily_revenue
    UNION ALL
    SELECT 'relationships', table_name, column_name, orphan_rows FROM orphan_proportion
    UNION ALL
    SELECT 'ref_orphan_proportion', table_name, column_name, failed::INTEGER
    FROM orphan_proportion WHERE max_orphan_pct > 0
    UNION ALL
    SELECT 'row_count_between', 'silver_orders', '', (count(*) NOT BETWEEN 8000 AND 12000)::INTEGER
    FROM silver_orders
    UNION ALL
    SELECT 'row_count_between', 'silver_order_items', '', (count(*) NOT BETWEEN 15000 AND 35000)::INTEGER
    FROM silver_order_items
),
with_status AS (
    SELECT kind, table_name, column_name, found::BIGINT AS failures, CASE
        WHEN found = 0 THEN 'pass'
        WHEN column_name = 'email' THEN 'warn'
        WHEN kind = 'relationships' AND column_name = 'collector_id' AND found <= 150 THEN 'warn'
        WHEN kind = 'relationships' AND column_name = 'card_id' AND found <= 25 THEN 'warn'
        ELSE 'fail'
    END AS status
    FROM measured
)
SELECT *, arg_max(status, list_position(['pass', 'warn', 'fail'], status)) OVER () AS verdict
FROM with_status
