SELECT logged_at AT TIME ZONE 'UTC' AS logged_at, source, table_name, column_name, status, failures
FROM qc_log
WHERE status <> 'pass'
ORDER BY 1 DESC
