SELECT column_name, price, count(*) AS row_count, money(price) AS amount
FROM raw_orders UNPIVOT INCLUDE NULLS (price FOR column_name IN (local_price, usd_price)) GROUP BY column_name, price
