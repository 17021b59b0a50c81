-- The sources without repeats.
distinct_orders AS (SELECT DISTINCT * FROM raw_orders),
distinct_statuses AS (SELECT DISTINCT * FROM raw_order_status),
distinct_customers AS (SELECT DISTINCT * FROM raw_customers),
distinct_geography AS (SELECT DISTINCT * FROM raw_geo_lookup),

-- The three built tables.
text_orders AS (
    SELECT o.id AS order_id, customer_id, product_id, currency, local_price, usd_price, purchase_platform,
           s.purchase_ts, ship_ts, delivery_ts, refund_ts
    FROM distinct_orders o LEFT JOIN distinct_statuses s ON o.id = s.order_id
),
built_orders AS (
    SELECT * REPLACE (money(local_price) AS local_price, money(usd_price) AS usd_price) FROM text_orders
),
built_customers AS (
    SELECT id AS customer_id, marketing_channel, account_creation_method, created_on, country, region, currency
    FROM distinct_customers LEFT JOIN distinct_geography ON country_code = country
),
built_products AS (SELECT DISTINCT * FROM raw_products),

-- The rows that the database accepts, and the last one for each key.
sound_orders AS (
    SELECT * FROM built_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
sound_customers AS (SELECT * FROM built_customers WHERE customer_id IS NOT NULL),
sound_products AS (
    SELECT * REPLACE (whole_number(price_usd) AS price_usd)
    FROM built_products p
    WHERE product_id IS NOT NULL AND (p.price_usd IS NULL OR whole_number(p.price_usd) IS NOT NULL)
),
winning_customers AS (
    SELECT * FROM sound_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY marketing_channel DESC NULLS LAST, account_creation_method DESC NULLS LAST,
                 created_on DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, currency DESC NULLS LAST
    ) = 1
),
winning_products AS (
    SELECT * EXCLUDE (specs) FROM sound_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price_usd DESC NULLS LAST
    ) = 1
),
numbered_orders AS (
    SELECT row_number() OVER (
               ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, currency NULLS FIRST,
                        local_price NULLS FIRST, usd_price NULLS FIRST, purchase_platform NULLS FIRST,
                        purchase_ts NULLS FIRST, ship_ts NULLS FIRST, delivery_ts NULLS FIRST, refund_ts NULLS FIRST
           ) - 1 AS row_index, *
    FROM built_orders
),

-- The rows that the extract accepts.
extract_orders AS (SELECT * FROM sound_orders WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
extract_customers AS (SELECT * FROM sound_customers WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
extract_products AS (SELECT * FROM sound_products WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),

-- One row per order, customer and product, and the lines with what those say about them.
milestones AS (
    SELECT order_id, min(valid_time(purchase_ts)) AS purchased_at, min(valid_time(ship_ts)) AS shipped_at,
           min(valid_time(delivery_ts)) AS delivered_at, min(valid_time(refund_ts)) AS refunded_at
    FROM raw_order_status WHERE order_id IS NOT NULL GROUP BY order_id
),
accounts AS (
    SELECT id AS customer_id, min(marketing_channel) AS marketing_channel,
           min(account_creation_method) AS account_creation_method, min(region) AS region
    FROM raw_customers LEFT JOIN raw_geo_lookup ON country_code = country
    WHERE id IS NOT NULL GROUP BY id
),
catalogue AS (
    SELECT product_id, min(category) AS category, max(whole_number(price_usd)) AS list_price
    FROM raw_products GROUP BY product_id
),
sales_lines AS (
    SELECT o.id AS order_id, o.customer_id, o.product_id, currency, money(o.local_price) AS local_price,
           money(o.usd_price) AS usd_price, purchase_platform, purchased_at, shipped_at, delivered_at, refunded_at,
           purchased_at::DATE AS purchase_date, date_trunc('month', purchased_at)::DATE AS purchase_month,
           marketing_channel, region, category, list_price
    FROM distinct_orders o
    LEFT JOIN milestones m ON o.id = m.order_id
    LEFT JOIN accounts a ON o.customer_id = a.customer_id
    LEFT JOIN catalogue c ON o.product_id = c.product_id
),
dated_lines AS (SELECT * FROM sales_lines WHERE purchased_at IS NOT NULL),
buyer_activity AS (
    SELECT customer_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(usd_price), 0)::DECIMAL(20, 2) AS revenue
    FROM dated_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
baskets AS (SELECT DISTINCT id, product_id FROM raw_orders WHERE id IS NOT NULL AND product_id IS NOT NULL)
