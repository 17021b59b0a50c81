SELECT order_id, customer_id, product_id, lag(order_id) OVER in_turn AS previous_order_id,
       date_diff('second', lag(purchased_at) OVER in_turn, purchased_at) AS gap_seconds
FROM (SELECT DISTINCT order_id, customer_id, product_id, purchased_at FROM dated_lines)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
WINDOW in_turn AS (PARTITION BY customer_id, product_id ORDER BY purchased_at, order_id)
QUALIFY gap_seconds <= 600
