SELECT
    check_name, table_name, column_name, run_date,
    max(failures) AS max_failures,
    ['pass', 'warn', 'fail', 'fail'][max(list_position(['pass', 'warn', 'fail', 'error'], status))] AS verdict
FROM qc_log
WHERE status IN ('pass', 'warn', 'fail', 'error')
GROUP BY check_name, table_name, column_name, run_date
