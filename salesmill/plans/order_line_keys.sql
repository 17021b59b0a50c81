SELECT id AS order_id, product_id FROM baskets
