SELECT * FROM db_orders s
WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = s.order_id AND o.product_id = s.product_id)
