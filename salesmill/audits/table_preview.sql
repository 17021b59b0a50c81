WITH staged AS (
    SELECT 'raw_orders' AS table_name, [*COLUMNS(*)] AS row_values FROM raw_orders
    UNION ALL SELECT 'raw_order_status', [*COLUMNS(*)] FROM raw_order_status
    UNION ALL SELECT 'raw_customers', [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_geo_lookup', [*COLUMNS(*)] FROM raw_geo_lookup
    UNION ALL SELECT 'raw_products', [*COLUMNS(*)] FROM raw_products
)
SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name ORDER BY [coalesce('+' || cell, '') FOR cell IN row_values]
       )::INTEGER AS row_no,
       row_values
FROM staged QUALIFY row_no <= 5
