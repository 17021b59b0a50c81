SELECT CASE WHEN COLUMNS(*) NOT IN ('N/A', 'n/a', '#N/A', 'NaN', 'NULL', 'null', 'None') THEN COLUMNS(*) END
FROM (
    SELECT 'orders' AS source_name, * FROM raw_orders
    UNION ALL BY NAME SELECT 'order_status' AS source_name, * FROM raw_order_status
    UNION ALL BY NAME SELECT 'customers' AS source_name, * FROM raw_customers
    UNION ALL BY NAME SELECT 'geo_lookup' AS source_name, * FROM raw_geo_lookup
    UNION ALL BY NAME SELECT 'products' AS source_name, * FROM raw_products
)
