WITH sold AS (SELECT purchase_month AS booking_month, sum(usd_price) AS amount FROM dated_lines GROUP BY 1),
paid_back AS (
    SELECT date_trunc('month', refunded_at)::DATE AS booking_month, sum(usd_price) AS amount
    FROM dated_lines WHERE refunded_at IS NOT NULL GROUP BY 1
)
SELECT booking_month, coalesce(sold.amount, 0)::DECIMAL(20, 2) AS gross_revenue,
       coalesce(paid_back.amount, 0)::DECIMAL(20, 2) AS refunds,
       (gross_revenue - refunds)::DECIMAL(20, 2) AS net_revenue
FROM sold FULL JOIN paid_back USING (booking_month)
