WITH products AS (
    SELECT region, year(purchased_at)::INTEGER AS purchase_year, product_id, count(*) AS line_count,
           coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
    FROM dated_lines WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT region, purchase_year, (row_number() OVER (market ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, line_count, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM products WINDOW market AS (PARTITION BY region, purchase_year) QUALIFY place <= 10
