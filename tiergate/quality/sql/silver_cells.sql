-- uses: silver_collectors, silver_shops, silver_cards, silver_orders, silver_order_items, silver_payments
SELECT 'silver_collectors' AS table_name, *
FROM (SELECT collector_id AS id, COLUMNS(*)::VARCHAR FROM silver_collectors)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'silver_shops' AS table_name, *
FROM (SELECT shop_id AS id, COLUMNS(*)::VARCHAR FROM silver_shops)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'silver_cards' AS table_name, *
FROM (SELECT card_id AS id, COLUMNS(*)::VARCHAR FROM silver_cards)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'silver_orders' AS table_name, *
FROM (SELECT order_id AS id, COLUMNS(*)::VARCHAR FROM silver_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'silver_order_items' AS table_name, *
FROM (SELECT order_item_id AS id, COLUMNS(*)::VARCHAR FROM silver_order_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'silver_payments' AS table_name, *
FROM (SELECT payment_id AS id, COLUMNS(*)::VARCHAR FROM silver_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
