-- uses: marketplace_run_restart, fct_daily_revenue
SELECT
    *,
    (SELECT count(*) FROM marketplace_run_restart WHERE status = 'warn') AS checks_warned,
    (SELECT count(*) FROM marketplace_run_restart WHERE status = 'fail') AS checks_failed,
    NOT EXISTS (SELECT * FROM marketplace_run_restart WHERE status = 'fail') AS published
FROM fct_daily_revenue
WHERE EXISTS (SELECT * FROM marketplace_run_restart WHERE source = 'gate')
