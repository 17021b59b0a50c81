WITH counts AS (
    SELECT 'orders' AS table_name,
           (SELECT count(*) FROM raw_orders) AS source_rows,
           (SELECT count(*) FROM distinct_orders) AS distinct_rows,
           (SELECT count(*) FROM distinct_orders ANTI JOIN raw_order_status ON id = order_id) AS unmatched_rows,
           (SELECT count(*) FROM built_orders) AS built_rows,
           (SELECT count(*) FROM extract_orders) AS published_rows
    UNION ALL
    SELECT 'customers',
           (SELECT count(*) FROM raw_customers),
           (SELECT count(*) FROM distinct_customers),
           (SELECT count(*) FROM distinct_customers ANTI JOIN raw_geo_lookup ON country_code = country),
           (SELECT count(*) FROM built_customers),
           (SELECT count(*) FROM extract_customers)
    UNION ALL
    SELECT 'products',
           (SELECT count(*) FROM raw_products),
           (SELECT count(*) FROM built_products),
           0,
           (SELECT count(*) FROM built_products),
           (SELECT count(*) FROM extract_products)
)
SELECT table_name, source_rows, source_rows - distinct_rows AS repeats_dropped, unmatched_rows,
       built_rows - distinct_rows AS rows_added, built_rows - published_rows AS rejected_rows, published_rows
FROM counts
