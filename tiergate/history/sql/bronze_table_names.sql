SELECT 'bronze_' || entity AS table_name, entity
FROM unnest(['collectors', 'shops', 'cards', 'orders', 'order_items', 'payments']) AS entities(entity)
