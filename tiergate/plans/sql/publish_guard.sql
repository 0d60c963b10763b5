-- uses: daily_revenue_enriched, verify_integrity
WITH stages AS (
    SELECT
        stage,
        count(*) FILTER (status = 'pass') AS passed,
        count(*) FILTER (status = 'fail') AS failed,
        sum(failures)::BIGINT AS failures,
        (SELECT if(bool_and(status = 'pass'), 'publish', 'alert') FROM verify_integrity) AS action,
        (SELECT count(*) FROM daily_revenue_enriched) AS candidate_rows
    FROM verify_integrity
    GROUP BY stage
)
SELECT *, if(action = 'publish', candidate_rows, 0) AS published_rows
FROM stages
