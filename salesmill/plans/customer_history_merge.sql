SELECT *, 1 AS from_load, NULL::INTEGER AS closed_by_load FROM (FROM db_customers INTERSECT FROM winning_customers)
UNION ALL
SELECT *, 1, 2 FROM (FROM db_customers EXCEPT FROM winning_customers)
UNION ALL
SELECT *, 2, NULL FROM (FROM winning_customers EXCEPT FROM db_customers)
