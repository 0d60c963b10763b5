SELECT
    source,
    invocation_id,
    min(logged_at) AT TIME ZONE 'UTC' AS started_at,
    count(*) AS results,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status IN ('fail', 'error')) AS failed,
    CASE WHEN failed > 0 THEN 'fail' WHEN warned > 0 THEN 'warn' ELSE 'pass' END AS verdict,
    sum(execution_time_s) AS total_seconds
FROM (SELECT DISTINCT * FROM qc_log)
GROUP BY source, invocation_id
