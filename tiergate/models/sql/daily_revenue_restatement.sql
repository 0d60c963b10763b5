-- uses: fct_daily_revenue
WITH orders_then AS (
    SELECT * FROM ranked_orders WHERE loaded_at < '2024-06-01'
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
),
payments_then AS (
    SELECT * FROM ranked_payments WHERE loaded_at < '2024-06-01'
    QUALIFY place = min(place) OVER (PARTITION BY payment_id)
),
mart_then AS (
    SELECT
        order_ts::DATE AS order_date,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT collector_id) AS collectors,
        sum(paid_amount)::DECIMAL(20, 2) AS revenue,
        sum(if(status = 'returned', paid_amount, 0)) AS returned_revenue
    FROM payments_then JOIN orders_then USING (order_id)
    GROUP BY order_date
)
SELECT
    coalesce(a.order_date, b.order_date) AS order_date,
    CASE WHEN a.orders IS NULL THEN 'added' WHEN b.orders IS NULL THEN 'removed' ELSE 'updated' END AS change,
    a.orders AS old_orders,
    b.orders AS new_orders,
    a.revenue AS old_revenue,
    b.revenue AS new_revenue
FROM mart_then a FULL JOIN fct_daily_revenue b ON a.order_date IS NOT DISTINCT FROM b.order_date
WHERE (a.orders, a.collectors, a.revenue, a.returned_revenue)
    IS DISTINCT FROM (b.orders, b.collectors, b.revenue, b.returned_revenue)
