-- Rows and faults in the 24-hour windows of load time that start every six hours.
SELECT
    time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(hours_back) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (loaded_at > event_at + INTERVAL 5 HOUR + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (charge_id IS NULL) AS no_charge_count,
    count(*) FILTER (
        flow_direction IS DISTINCT FROM if(event_subtype = 'charge', 'inflow', 'outflow')
    ) AS wrong_flow_count,
    count(*) FILTER (
        currency <> 'USD' AND amount_original_currency IS NULL
    ) AS conversion_failed_count
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM raw_activity)
GROUP BY ALL
