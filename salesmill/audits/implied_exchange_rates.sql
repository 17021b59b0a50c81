WITH rates AS (
    SELECT currency, purchase_month, (local_price * 100)::BIGINT / (usd_price * 100)::BIGINT AS rate
    FROM dated_lines WHERE currency IS NOT NULL AND local_price > 0 AND usd_price > 0
),
medians AS (
    SELECT currency, purchase_month, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
    FROM rates GROUP BY 1, 2
)
SELECT currency, purchase_month, count(*) AS line_count, median_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) FILTER (rate > 2 * median_rate OR rate < median_rate / 2) AS outlier_lines
FROM rates JOIN medians USING (currency, purchase_month) GROUP BY currency, purchase_month, median_rate
