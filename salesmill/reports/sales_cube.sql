SELECT grouping(purchase_year, region, category, purchase_platform)::INTEGER AS rolled_up,
       purchase_year, region, category, purchase_platform, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, year(purchased_at)::INTEGER AS purchase_year FROM sales_lines)
GROUP BY CUBE (purchase_year, region, category, purchase_platform) HAVING count(*) > 0
