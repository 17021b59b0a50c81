WITH days AS (
    SELECT unnest(generate_series(min(purchased_at::DATE), max(purchased_at::DATE), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM milestones
),
still_open AS (
    SELECT backlog_date, coalesce(shipped_at::DATE <= backlog_date, false) AS shipped
    FROM days JOIN milestones ON purchased_at::DATE <= backlog_date
        AND backlog_date < coalesce(least(delivered_at, refunded_at)::DATE, DATE 'infinity')
)
SELECT backlog_date, count(*) FILTER (NOT shipped) AS awaiting_shipment, count(*) FILTER (shipped) AS in_transit
FROM days LEFT JOIN still_open USING (backlog_date) GROUP BY backlog_date
