WITH referring AS (
    SELECT 'order_customer' AS relation, customer_id AS key_value FROM distinct_orders
    UNION ALL SELECT 'order_product', product_id FROM distinct_orders
    UNION ALL SELECT 'order_status', id FROM distinct_orders
    UNION ALL SELECT 'status_order', order_id FROM distinct_statuses
    UNION ALL SELECT 'customer_country', country_code FROM distinct_customers
),
targets AS (
    SELECT 'order_customer' AS relation, id AS key_value FROM raw_customers
    UNION ALL SELECT 'order_product', product_id FROM raw_products
    UNION ALL SELECT 'order_status', order_id FROM raw_order_status
    UNION ALL SELECT 'status_order', id FROM raw_orders
    UNION ALL SELECT 'customer_country', country FROM raw_geo_lookup
),
orphans AS (
    SELECT relation, key_value, count(*) AS row_count
    FROM referring ANTI JOIN targets USING (relation, key_value)
    WHERE key_value IS NOT NULL GROUP BY relation, key_value
)
SELECT *, EXISTS (
           SELECT 1 FROM targets t
           WHERE t.relation = o.relation AND lower(trim(t.key_value, ' ')) = lower(trim(o.key_value, ' '))
       ) AS near_match
FROM orphans o
