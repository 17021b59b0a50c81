SELECT 'orders' AS table_name, * FROM extract_orders
UNION ALL BY NAME
SELECT 'customers' AS table_name, * FROM extract_customers
UNION ALL BY NAME
SELECT 'products' AS table_name, * FROM extract_products
