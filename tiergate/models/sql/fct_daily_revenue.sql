-- uses: stg_orders, stg_payments
SELECT
    order_date,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT collector_id) AS collectors,
    sum(paid_amount)::DECIMAL(20, 2) AS revenue,
    sum(if(status = 'returned', paid_amount, 0))::DECIMAL(20, 2) AS returned_revenue
FROM stg_payments JOIN stg_orders USING (order_id)
GROUP BY order_date
