WITH rates AS (
    SELECT currency, purchase_date AS rate_date, sum(local_price)::DOUBLE / sum(usd_price)::DOUBLE AS rate
    FROM dated_lines WHERE local_price > 0 AND usd_price > 0 GROUP BY 1, 2
),
unpriced AS (
    SELECT order_id, product_id, currency, local_price, purchase_date,
           (SELECT max(rate_date) FROM rates r WHERE r.currency = l.currency AND rate_date <= purchase_date)
               AS rate_date
    FROM sales_lines l WHERE usd_price IS NULL
)
SELECT unpriced.*, local_price / rate AS estimated_usd FROM unpriced LEFT JOIN rates USING (currency, rate_date)
