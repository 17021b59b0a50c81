SELECT valid_time(purchase_ts)::DATE AS sales_date, purchase_platform, count(*) AS line_count,
       count(*) - count(money(usd_price)) AS unpriced_lines,
       coalesce(sum(money(usd_price)), 0)::DECIMAL(20, 2) AS revenue
FROM distinct_orders WHERE sales_date IS NOT NULL GROUP BY 1, 2
