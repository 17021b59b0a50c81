WITH typed_products AS (SELECT * REPLACE (whole_number(price_usd) AS price_usd) FROM built_products),
shapes AS (
    SELECT 'orders' AS table_name, count(*) AS row_count,
           ['order_id', 'customer_id', 'product_id', 'currency', 'local_price', 'usd_price', 'purchase_platform',
            'purchase_ts', 'ship_ts', 'delivery_ts', 'refund_ts'] AS names,
           [count(order_id), count(customer_id), count(product_id), count(currency), count(local_price),
            count(usd_price), count(purchase_platform), count(purchase_ts), count(ship_ts), count(delivery_ts),
            count(refund_ts)] AS filled
    FROM built_orders
    UNION ALL
    SELECT 'customers', count(*),
           ['customer_id', 'marketing_channel', 'account_creation_method', 'created_on', 'country', 'region',
            'currency'],
           [count(customer_id), count(marketing_channel), count(account_creation_method), count(created_on),
            count(country), count(region), count(currency)]
    FROM built_customers
    UNION ALL
    SELECT 'products', count(*), ['product_id', 'product_name', 'category', 'specs', 'price_usd'],
           [count(product_id), count(product_name), count(category), count(specs), count(price_usd)]
    FROM typed_products
)
SELECT table_name, names[column_no] AS column_name, column_no::INTEGER AS column_no,
       CASE WHEN column_name LIKE '%price' THEN 'decimal(10,2)' WHEN column_name = 'price_usd' THEN 'int'
            ELSE 'string' END AS data_type,
       row_count, len(names)::INTEGER AS column_count, row_count - filled[column_no] AS null_count
FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM shapes)
