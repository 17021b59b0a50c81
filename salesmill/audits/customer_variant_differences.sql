WITH lenient_customers AS (
    SELECT DISTINCT
        CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'NULL', 'null', 'None') THEN COLUMNS(*) END
    FROM raw_customers
),
lenient_geography AS (
    SELECT DISTINCT
        CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'NULL', 'null', 'None') THEN COLUMNS(*) END
    FROM raw_geo_lookup
),
variants AS (
    SELECT *, 'script' AS variant FROM built_customers
    UNION ALL
    SELECT id, marketing_channel, account_creation_method, created_on, country, region, currency, 'notebook'
    FROM lenient_customers LEFT JOIN lenient_geography ON country_code IS NOT DISTINCT FROM country
)
SELECT * EXCLUDE (variant), count(*) FILTER (variant = 'script') AS script_rows,
       count(*) FILTER (variant = 'notebook') AS notebook_rows
FROM variants GROUP BY ALL HAVING script_rows <> notebook_rows
