SELECT
    check_name, table_name, column_name,
    count(*) AS results,
    list(failures ORDER BY failures)[(50 * results + 99) // 100] AS median_failures,
    list(failures ORDER BY failures)[(95 * results + 99) // 100] AS p95_failures,
    max(failures) AS max_failures,
    list(execution_time_s ORDER BY execution_time_s)[(95 * results + 99) // 100] AS p95_seconds,
    count(*) FILTER (status = 'fail') / results AS fail_share
FROM (SELECT DISTINCT * FROM qc_log WHERE status IN ('pass', 'warn', 'fail'))
GROUP BY check_name, table_name, column_name
