SELECT * FROM built_products
