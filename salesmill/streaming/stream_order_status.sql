SELECT *, CASE WHEN refunded_at IS NOT NULL THEN 'refunded' WHEN delivered_at IS NOT NULL THEN 'delivered'
               WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN purchased_at IS NOT NULL THEN 'purchased'
               ELSE 'unknown' END AS state
FROM milestones
