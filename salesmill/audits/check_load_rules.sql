WITH cells AS (
    SELECT 'orders' AS table_name, * FROM text_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM built_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM built_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
checks AS (
    SELECT *, 'not_null' AS rule, cell IS NULL AS broken FROM cells WHERE column_name LIKE '%id'
    UNION ALL
    SELECT *, 'money', cell IS NOT NULL AND money(cell) IS NULL FROM cells WHERE column_name LIKE '%price'
    UNION ALL
    SELECT *, 'whole', cell IS NOT NULL AND whole_number(cell) IS NULL FROM cells WHERE column_name = 'price_usd'
    UNION ALL
    SELECT *, 'max_255', length(cell) > 255 FROM cells WHERE column_name NOT LIKE '%price%'
)
SELECT table_name, column_name, rule, count(*) FILTER (broken) AS violations, count(*) AS rows_checked
FROM checks GROUP BY table_name, column_name, rule
