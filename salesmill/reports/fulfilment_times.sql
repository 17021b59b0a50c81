WITH placed AS (
    SELECT order_id, purchase_month, purchased_at, shipped_at, delivered_at, min(region) AS region
    FROM dated_lines GROUP BY ALL
),
durations AS (
    SELECT *, 'ship' AS stage, date_diff('second', purchased_at, shipped_at) / 3600 AS elapsed FROM placed
    UNION ALL
    SELECT *, 'deliver', date_diff('second', purchased_at, delivered_at) / 3600 FROM placed
)
SELECT region, purchase_month, stage, count(*) AS order_count, avg(elapsed) AS mean_hours,
       quantile_cont(elapsed, 0.5) AS median_hours, quantile_cont(elapsed, 0.95) AS p95_hours
FROM durations WHERE elapsed >= 0 GROUP BY region, purchase_month, stage
