WITH stored AS (SELECT * EXCLUDE (row_index) FROM db_orders),
tagged AS (
    SELECT 'old' AS tag, * FROM stored
    UNION ALL SELECT 'new', * FROM sound_orders
    UNION ALL SELECT 'added', * FROM (FROM sound_orders EXCEPT ALL FROM stored)
    UNION ALL SELECT 'removed', * FROM (FROM stored EXCEPT ALL FROM sound_orders)
)
SELECT date_trunc('month', valid_time(purchase_ts))::DATE AS purchase_month,
       count(*) FILTER (tag = 'old') AS old_rows, count(*) FILTER (tag = 'new') AS new_rows,
       count(*) FILTER (tag = 'added') AS rows_added, count(*) FILTER (tag = 'removed') AS rows_removed,
       coalesce(sum(usd_price) FILTER (tag = 'old'), 0)::DECIMAL(20, 2) AS old_revenue,
       coalesce(sum(usd_price) FILTER (tag = 'new'), 0)::DECIMAL(20, 2) AS new_revenue
FROM tagged GROUP BY 1
