SELECT id AS customer_id, marketing_channel, account_creation_method, created_on, country, region, currency
FROM distinct_customers LEFT JOIN distinct_geography ON country_code IS NOT DISTINCT FROM country
