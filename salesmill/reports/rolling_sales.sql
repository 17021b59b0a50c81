WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM dated_lines
)
SELECT sales_date,
       coalesce(sum(usd_price) FILTER (purchase_date = sales_date), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(usd_price) FILTER (purchase_date >= sales_date - 6), 0)::DECIMAL(20, 2) AS revenue_7d,
       coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue_28d,
       count(DISTINCT customer_id) AS customers_28d
FROM days LEFT JOIN dated_lines ON purchase_date BETWEEN sales_date - 27 AND sales_date GROUP BY sales_date
