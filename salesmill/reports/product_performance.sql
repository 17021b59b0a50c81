WITH products AS (
    SELECT product_id, count(*) AS line_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue,
           count(refunded_at) / count(*) AS refund_rate, list_price,
           avg(usd_price) / nullif(list_price, 0) AS price_ratio
    FROM sales_lines WHERE product_id IS NOT NULL GROUP BY product_id, list_price
)
SELECT *, (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM products
