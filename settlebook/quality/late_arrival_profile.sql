-- Each month's events by the delay of their first delivery.
WITH delays AS (
    SELECT
        date_trunc('month', min(event_at))::TIMESTAMP AS event_month,
        epoch(min(loaded_at) - (min(event_at) + INTERVAL 5 HOUR)) / 3600 AS delay
    FROM raw_activity
    GROUP BY balance_transaction_id
    HAVING delay IS NOT NULL
)
SELECT
    event_month,
    CASE
        WHEN delay <= 1 THEN 'hour'
        WHEN delay <= 24 THEN 'day'
        WHEN delay <= 168 THEN 'week'
        WHEN delay <= 720 THEN 'month'
        ELSE 'longer'
    END AS delay_band,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_month) AS event_share,
    max(delay) AS max_delay_hours
FROM delays
GROUP BY event_month, delay_band
