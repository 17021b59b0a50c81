WITH copies AS (
    SELECT *, count(*) FILTER (action = 'kept') OVER content AS stored_copies,
           count(*) FILTER (action = 'inserted') OVER content AS fresh_copies,
           row_number() OVER (content ORDER BY action DESC, row_index) AS copy_no
    FROM (SELECT *, 'kept' AS action FROM db_orders UNION ALL SELECT *, 'inserted' FROM numbered_orders)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    WINDOW content AS (
        PARTITION BY order_id, customer_id, product_id, currency, local_price, usd_price, purchase_platform,
                     purchase_ts, ship_ts, delivery_ts, refund_ts
    )
)
SELECT * EXCLUDE (stored_copies, fresh_copies, copy_no) FROM copies WHERE action = 'kept' AND copy_no <= fresh_copies
UNION ALL
SELECT (SELECT coalesce(max(row_index), -1) FROM db_orders) + row_number() OVER (ORDER BY row_index),
       * EXCLUDE (row_index, stored_copies, fresh_copies, copy_no)
FROM copies WHERE action = 'inserted' AND copy_no > 2 * stored_copies
