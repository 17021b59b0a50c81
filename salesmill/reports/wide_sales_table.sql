SELECT order_id, customer_id, product_id, purchase_platform, usd_price, purchased_at, shipped_at, delivered_at,
       refunded_at, marketing_channel, region, category
FROM sales_lines
