-- uses: bronze_rows
WITH loaded AS (
    SELECT table_name, loaded_at::DATE AS load_date, count(*) AS n
    FROM bronze_rows
    WHERE table_name IN ('bronze_orders', 'bronze_order_items', 'bronze_payments')
    GROUP BY ALL
),
calendar AS (
    SELECT table_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded GROUP BY table_name
),
days AS (
    SELECT table_name, load_date, coalesce(n, 0) AS row_count
    FROM calendar LEFT JOIN loaded USING (table_name, load_date)
)
SELECT d.table_name, d.load_date, d.row_count, median(e.row_count) AS baseline, CASE
    WHEN baseline IS NULL THEN 'no_baseline'
    WHEN 5 * d.row_count < 4 * baseline THEN 'shrank'
    WHEN 5 * d.row_count > 6 * baseline THEN 'ballooned'
    ELSE 'ok'
END AS status
FROM days d LEFT JOIN days e ON e.table_name = d.table_name AND d.load_date - e.load_date IN (7, 14, 21, 28)
GROUP BY d.table_name, d.load_date, d.row_count
