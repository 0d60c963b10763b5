WITH weeks AS (
    SELECT
        check_name, table_name, column_name,
        date_trunc('week', run_date)::DATE AS week_start,
        count(*) AS results,
        avg(failures) AS mean_failures,
        max(failures) AS max_failures
    FROM (SELECT DISTINCT * FROM qc_log WHERE status IN ('pass', 'warn', 'fail'))
    GROUP BY ALL
)
SELECT w.*, p.mean_failures AS previous_mean, w.mean_failures / nullif(p.mean_failures, 0) AS drift_ratio
FROM weeks w LEFT JOIN weeks p
    ON (p.check_name, p.table_name, p.column_name) = (w.check_name, w.table_name, w.column_name)
    AND p.week_start = w.week_start - 7
