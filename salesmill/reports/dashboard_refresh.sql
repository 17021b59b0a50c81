WITH loaded AS (
    SELECT DISTINCT order_id, customer_id, product_id, currency AS paid_in, local_price, usd_price, purchase_platform,
           row_number() OVER (
               PARTITION BY order_id, customer_id, product_id, currency, local_price, usd_price, purchase_platform,
                            purchase_ts, ship_ts, delivery_ts, refund_ts
           ) AS unit_no,
           min(valid_time(purchase_ts)) OVER same_order AS purchased_at,
           min(valid_time(delivery_ts)) OVER same_order AS delivered_at,
           min(valid_time(refund_ts)) OVER same_order AS refunded_at
    FROM db_orders WINDOW same_order AS (PARTITION BY order_id)
),
facts AS (
    SELECT *, date_diff('second', purchased_at, delivered_at) / 86400 AS delivery_days
    FROM loaded LEFT JOIN db_customers USING (customer_id) LEFT JOIN db_products USING (product_id)
),
leaders AS (SELECT product_id FROM facts GROUP BY 1 ORDER BY coalesce(sum(usd_price), 0) DESC, product_id LIMIT 10),
placed AS (
    SELECT 'sales' AS dashboard, 'overall' AS tile, 'all' AS label, * FROM facts
    UNION ALL SELECT 'sales', 'purchase_month', strftime(purchased_at, '%Y-%m-01'), * FROM facts
    UNION ALL SELECT 'sales', 'category', category, * FROM facts
    UNION ALL SELECT 'sales', 'purchase_platform', purchase_platform, * FROM facts
    UNION ALL SELECT 'sales', 'top_product', product_id, * FROM facts WHERE product_id IN (FROM leaders)
    UNION ALL SELECT 'customers', 'region', region, * FROM facts
    UNION ALL SELECT 'customers', 'country', country, * FROM facts
    UNION ALL SELECT 'customers', 'marketing_channel', marketing_channel, * FROM facts
    UNION ALL SELECT 'customers', 'account_creation_method', account_creation_method, * FROM facts
)
SELECT dashboard, tile, label, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue,
       count(refunded_at) / count(*) AS refund_rate,
       avg(delivery_days) FILTER (delivery_days >= 0) AS mean_delivery_days,
       revenue::DOUBLE / order_count AS average_order_value
FROM placed GROUP BY dashboard, tile, label
