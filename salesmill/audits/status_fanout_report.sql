SELECT order_id, count(*) AS line_count, status_rows, count(*) * (status_rows - 1) AS extra_rows,
       (coalesce(sum(usd_price), 0) * (status_rows - 1))::DECIMAL(20, 2) AS overstated_usd
FROM sales_lines JOIN (SELECT order_id, count(*) AS status_rows FROM distinct_statuses GROUP BY 1) USING (order_id)
WHERE status_rows > 1 GROUP BY order_id, status_rows
