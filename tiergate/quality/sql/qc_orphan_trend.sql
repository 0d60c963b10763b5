SELECT run_date, max(failures) AS orphans
FROM qc_log
WHERE (table_name, column_name) = ('silver_orders', 'collector_id')
GROUP BY run_date
ORDER BY run_date
