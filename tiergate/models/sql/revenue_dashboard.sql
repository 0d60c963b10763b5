-- uses: fct_daily_revenue
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM fct_daily_revenue
),
days AS (
    SELECT order_date, coalesce(revenue, 0) AS revenue, coalesce(returned_revenue, 0) AS returned
    FROM calendar LEFT JOIN fct_daily_revenue USING (order_date)
)
SELECT
    order_date,
    revenue,
    (sum(revenue) OVER week)::DECIMAL(30, 2) AS revenue_7d,
    (revenue - lag(revenue, 7) OVER (ORDER BY order_date))::DECIMAL(21, 2) AS week_change,
    sum(returned) OVER week / nullif(sum(revenue) OVER week, 0) AS returned_share_7d
FROM days
WINDOW week AS (ORDER BY order_date ROWS 6 PRECEDING)
