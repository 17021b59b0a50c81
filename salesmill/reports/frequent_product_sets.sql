WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / (SELECT count(DISTINCT id) FROM baskets) AS share FROM baskets
),
subsets AS (
    SELECT id, [product_id] AS product_ids, share AS expected_share FROM members
    UNION ALL
    SELECT id, list_append(product_ids, product_id), expected_share * share
    FROM subsets JOIN members USING (id) WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT id) FROM baskets) / min(expected_share) AS lift
FROM subsets WHERE len(product_ids) > 1 GROUP BY product_ids HAVING count(*) >= 5
