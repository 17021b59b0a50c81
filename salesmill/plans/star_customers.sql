SELECT * FROM built_customers
