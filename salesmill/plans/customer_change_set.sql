WITH on_both_sides AS (
    SELECT f.*, [name FOR name IN [
               CASE WHEN f.marketing_channel IS DISTINCT FROM s.marketing_channel THEN 'marketing_channel' END,
               CASE WHEN f.account_creation_method IS DISTINCT FROM s.account_creation_method
                    THEN 'account_creation_method' END,
               CASE WHEN f.created_on IS DISTINCT FROM s.created_on THEN 'created_on' END,
               CASE WHEN f.country IS DISTINCT FROM s.country THEN 'country' END,
               CASE WHEN f.region IS DISTINCT FROM s.region THEN 'region' END,
               CASE WHEN f.currency IS DISTINCT FROM s.currency THEN 'currency' END
           ] IF name IS NOT NULL] AS changed
    FROM winning_customers f JOIN db_customers s ON f.customer_id = s.customer_id
)
SELECT * EXCLUDE (changed), CASE WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS action,
       changed AS changed_columns
FROM on_both_sides
UNION ALL
SELECT *, 'insert', [] FROM winning_customers ANTI JOIN db_customers USING (customer_id)
UNION ALL
SELECT *, 'delete', [] FROM db_customers ANTI JOIN winning_customers USING (customer_id)
