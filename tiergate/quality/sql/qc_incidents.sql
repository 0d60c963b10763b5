WITH observed AS (
    SELECT
        check_name, table_name, column_name,
        logged_at AT TIME ZONE 'UTC' AS seen_at,
        bool_or(status IN ('fail', 'error')) AS bad,
        max(failures) AS failures
    FROM qc_log
    WHERE status IN ('pass', 'warn', 'fail', 'error')
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (NOT bad) OVER history AS good_before, lead(seen_at) OVER history AS next_at
    FROM observed
    WINDOW history AS (PARTITION BY check_name, table_name, column_name ORDER BY seen_at)
)
SELECT
    check_name, table_name, column_name,
    min(seen_at) AS started_at,
    max(seen_at) AS last_bad_at,
    count(*) AS observations,
    max(failures) AS peak_failures,
    arg_max_null(next_at, seen_at) AS recovered_at
FROM runs
WHERE bad
GROUP BY check_name, table_name, column_name, good_before
