WITH RECURSIVE members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets),
links AS (
    SELECT a.product_id, b.product_id AS partner
    FROM members a JOIN members b ON a.id = b.id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.holders, b.holders
    HAVING count(*) >= 3 AND 20 * count(*) >= a.holders + b.holders - count(*)
),
reachable AS (
    SELECT product_id, product_id AS reached FROM baskets
    UNION
    SELECT r.product_id, l.partner FROM reachable r JOIN links l ON l.product_id = r.reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.product_id = r.product_id) AS link_count
FROM reachable r GROUP BY product_id
