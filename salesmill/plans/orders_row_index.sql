SELECT * FROM numbered_orders
