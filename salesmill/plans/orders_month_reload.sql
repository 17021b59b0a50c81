SELECT date_trunc('month', valid_time(purchase_ts))::DATE AS purchase_month, * EXCLUDE (row_index)
FROM db_orders WHERE purchase_month < DATE '2023-09-01'
UNION ALL
SELECT date_trunc('month', valid_time(purchase_ts))::DATE AS purchase_month, *
FROM sound_orders WHERE purchase_month IS NULL OR purchase_month >= DATE '2023-09-01'
