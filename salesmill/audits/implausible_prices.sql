SELECT order_id, product_id, usd_price, list_price,
       CASE WHEN usd_price < 0 THEN 'negative'
            WHEN usd_price = 0 THEN 'zero'
            WHEN list_price <= 0 THEN NULL
            WHEN usd_price BETWEEN 50 * list_price::BIGINT AND 200 * list_price::BIGINT THEN 'decimal_point_missing'
            WHEN usd_price NOT BETWEEN list_price / 2 AND 2 * list_price::BIGINT THEN 'far_from_list' END AS problem
FROM sales_lines WHERE problem IS NOT NULL
