WITH built AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'orders' AS table_name, * FROM built_orders
        UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM built_customers
        UNION ALL BY NAME SELECT 'products' AS table_name, * FROM built_products
    )
),
declared AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM (VALUES
        ('orders', ['order_id', 'customer_id', 'product_id', 'currency', 'purchase_platform', 'purchase_ts', 'ship_ts',
                    'delivery_ts', 'refund_ts']),
        ('customers', ['customer_id', 'marketing_channel', 'account_creation_method', 'created_on', 'country', 'region',
                       'currency']),
        ('products', ['product_id', 'product_name', 'category', 'specs', 'price_usd'])
    ) AS tables (table_name, names)
),
checked AS (
    SELECT row_no, column_name, column_no,
           CASE WHEN cell IS NULL THEN CASE WHEN column_name LIKE '%id' THEN 'not_null' END
                WHEN column_name = 'price_usd' THEN CASE WHEN whole_number(cell) IS NULL THEN 'whole' END
                WHEN length(cell) > 255 THEN 'max_255' END AS rule
    FROM (SELECT * EXCLUDE (local_price, usd_price) FROM built)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, table_name))))
    JOIN declared USING (table_name, column_name)
),
reasons AS (
    SELECT row_no, string_agg(column_name || ': ' || rule, '; ' ORDER BY column_no) AS reject_reason
    FROM checked WHERE rule IS NOT NULL GROUP BY row_no
)
SELECT * EXCLUDE (row_no) FROM built JOIN reasons USING (row_no)
