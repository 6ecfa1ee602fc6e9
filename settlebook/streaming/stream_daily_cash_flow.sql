-- The signed money of distinct events per day and revenue category.
SELECT
    event_at::DATE AS event_date,
    coalesce(category, 'other') AS revenue_category,
    count(*) AS event_count,
    coalesce(sum(if(event_subtype = 'charge', cents, -cents)), 0) / 100 AS net_amount
FROM ${distinct_events}
LEFT JOIN ${revenue_categories} USING (event_subtype)
WHERE event_at IS NOT NULL
GROUP BY ALL
