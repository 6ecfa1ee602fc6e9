-- Each month's events by their stored times and by the same times in UTC.
WITH readings AS (
    SELECT
        unnest([false, true]) AS is_utc,
        unnest([event_at, event_at + INTERVAL 5 HOUR]) AS moment,
        coalesce(round(100 * if(event_subtype = 'charge', amount, -amount)), 0) AS net,
        charged_at
    FROM raw_activity
    LEFT JOIN ${distinct_charges} USING (charge_id)
    WHERE event_at IS NOT NULL
)
SELECT
    date_trunc('month', moment)::TIMESTAMP AS event_month,
    count(*) FILTER (NOT is_utc) AS stored_event_count,
    count(*) FILTER (is_utc) AS utc_event_count,
    sum(if(is_utc, 0, net)) / 100 AS stored_net_amount,
    sum(if(is_utc, net, 0)) / 100 AS utc_net_amount,
    count(*) FILTER (NOT is_utc AND moment::DATE < charged_at::DATE) AS stored_before_charge_count,
    count(*) FILTER (is_utc AND moment::DATE < charged_at::DATE) AS utc_before_charge_count
FROM readings
GROUP BY ALL
