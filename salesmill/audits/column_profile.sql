WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_status', * FROM raw_order_status UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geo_lookup', * FROM raw_geo_lookup UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell IN ('N/A', 'n/a', '#N/A', 'NaN', 'NULL', 'null', 'None')) AS marker_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM counted GROUP BY table_name, column_name
