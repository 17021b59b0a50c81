SELECT * FROM built_orders
