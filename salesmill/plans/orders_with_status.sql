SELECT * FROM text_orders
