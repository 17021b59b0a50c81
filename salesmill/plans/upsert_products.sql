SELECT *, CASE WHEN product_id IN (SELECT product_id FROM db_products) THEN 'overwritten' ELSE 'inserted' END AS action
FROM winning_products
UNION ALL
SELECT *, 'kept' FROM db_products ANTI JOIN winning_products USING (product_id)
