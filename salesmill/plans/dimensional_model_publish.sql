WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE::VARCHAR AS member_id
    FROM sales_lines
),
mentions(dimension, member_id, parent_label, described, line_count, usd_price) AS (
    SELECT 'customer', customer_id, region, true, 0, NULL FROM accounts
    UNION ALL SELECT 'product', product_id, category, true, 0, NULL FROM catalogue WHERE product_id IS NOT NULL
    UNION ALL SELECT 'day', member_id, member_id[:7], true, 0, NULL FROM days
    UNION ALL SELECT unnest(['customer', 'product', 'day']), NULL, NULL, false, 0, NULL
    UNION ALL SELECT unnest(['customer', 'product', 'day']), unnest([customer_id, product_id, purchase_date::VARCHAR]),
                     NULL, false, 1, usd_price
    FROM sales_lines
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_id NULLS FIRST) - 1 AS member_key,
       member_id, NOT bool_or(described) AS placeholder, min(parent_label) AS parent_label,
       sum(line_count)::BIGINT AS line_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
FROM mentions GROUP BY dimension, member_id
