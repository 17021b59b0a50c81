WITH days AS (
    SELECT *, valid_time(purchase_ts)::DATE AS purchased, valid_time(ship_ts)::DATE AS shipped,
           valid_time(delivery_ts)::DATE AS delivered, valid_time(refund_ts)::DATE AS refunded
    FROM distinct_statuses WHERE order_id IS NOT NULL
),
problems AS (
    SELECT order_id, 'invalid_time' AS problem FROM days
    WHERE list_count([purchase_ts, ship_ts, delivery_ts, refund_ts])
        > list_count([purchased, shipped, delivered, refunded])
    UNION ALL SELECT order_id, 'ship_before_purchase' FROM days WHERE shipped < purchased
    UNION ALL SELECT order_id, 'delivery_before_ship' FROM days WHERE delivered < shipped
    UNION ALL SELECT order_id, 'refund_before_purchase' FROM days WHERE refunded < purchased
    UNION ALL SELECT order_id, 'purchase_conflict' FROM days
    WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = order_id AND valid_time(o.purchase_ts)::DATE <> purchased)
)
SELECT order_id, problem, count(*) AS status_rows FROM problems GROUP BY order_id, problem
