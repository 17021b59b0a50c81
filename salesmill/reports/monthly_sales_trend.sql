WITH months AS (
    SELECT purchase_month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
    FROM dated_lines GROUP BY purchase_month
)
SELECT this.*, this.revenue::DOUBLE / this.order_count AS average_order_value,
       (this.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0) AS month_growth,
       (this.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0) AS year_growth
FROM months this
LEFT JOIN months last_month ON last_month.purchase_month = this.purchase_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.purchase_month = this.purchase_month - INTERVAL 12 MONTH
