WITH buyers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(usd_price) AS spent FROM sales_lines GROUP BY 1
)
SELECT marketing_channel, account_creation_method, count(*) AS accounts, count(order_count) AS buyers,
       count(*) FILTER (order_count >= 2) AS repeat_buyers, coalesce(sum(spent), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(spent), 0)::DOUBLE / count(*) AS revenue_per_account
FROM accounts LEFT JOIN buyers USING (customer_id) GROUP BY marketing_channel, account_creation_method
