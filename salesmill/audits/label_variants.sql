WITH cells AS (
    SELECT 'orders' AS source_name, column_name, spelling
    FROM raw_orders UNPIVOT (spelling FOR column_name IN (currency, purchase_platform))
    UNION ALL
    SELECT 'customers', column_name, spelling
    FROM raw_customers UNPIVOT (spelling FOR column_name IN (marketing_channel, account_creation_method, country_code))
    UNION ALL SELECT 'geo_lookup', 'region', region FROM raw_geo_lookup
    UNION ALL SELECT 'products', 'category', category FROM raw_products
)
SELECT source_name, column_name, spelling, count(*) AS row_count,
       first_value(spelling) OVER (
           PARTITION BY source_name, column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
       ) AS usual_spelling
FROM cells GROUP BY source_name, column_name, spelling QUALIFY spelling <> usual_spelling
