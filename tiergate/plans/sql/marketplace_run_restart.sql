-- uses: landed_collectors as bronze_collectors, landed_shops as bronze_shops
-- uses: landed_cards as bronze_cards, landed_orders as bronze_orders
-- uses: landed_order_items as bronze_order_items, landed_payments as bronze_payments
-- uses: manifest_gate, counts_reconcile, quality_gate
SELECT 'reconcile' AS source, 'count_reconcile' AS kind, entity AS table_name, '' AS column_name, status,
    failures
FROM counts_reconcile
WHERE (SELECT bool_and(released) FROM manifest_gate)
UNION ALL
SELECT 'gate', kind, table_name, column_name, status, failures
FROM quality_gate
WHERE (SELECT bool_and(released) FROM manifest_gate)
    AND (SELECT bool_and(status <> 'fail') FROM counts_reconcile)
