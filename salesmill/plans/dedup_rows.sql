SELECT 'orders' AS source_name, * FROM distinct_orders
UNION ALL BY NAME SELECT 'order_status' AS source_name, * FROM distinct_statuses
UNION ALL BY NAME SELECT 'customers' AS source_name, * FROM distinct_customers
UNION ALL BY NAME SELECT 'geo_lookup' AS source_name, * FROM distinct_geography
UNION ALL BY NAME SELECT 'products' AS source_name, * FROM built_products
