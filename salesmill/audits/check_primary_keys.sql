WITH cells AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, column_name, cell
    FROM built_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
    UNION ALL
    SELECT 'products', product_id, column_name, cell
    FROM built_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (product_id))))
),
per_column AS (
    SELECT table_name, key_value, column_name, count(*) AS row_count, count(DISTINCT [cell]) AS different_values
    FROM cells GROUP BY ALL
)
SELECT table_name, key_value, row_count,
       coalesce(list(column_name ORDER BY column_name) FILTER (different_values > 1), []) AS differing_columns
FROM per_column WHERE key_value IS NULL OR row_count > 1 GROUP BY table_name, key_value, row_count
