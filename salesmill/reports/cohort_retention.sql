WITH placed AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM dated_lines WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
FROM placed JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
