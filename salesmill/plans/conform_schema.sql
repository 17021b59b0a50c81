SELECT product_id, product_name, category, whole_number(price_usd) AS price_usd FROM built_products
