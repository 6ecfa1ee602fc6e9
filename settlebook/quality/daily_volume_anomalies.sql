-- Each feed's daily row count against the 28 days before.
WITH dated (table_name, activity_date) AS (
    SELECT 'raw_charges', created_at::DATE FROM raw_charges
    UNION ALL SELECT 'raw_activity', event_at::DATE FROM raw_activity
),
calendar AS (
    SELECT
        table_name,
        unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
            AS activity_date
    FROM dated
    GROUP BY table_name
),
counts AS (
    SELECT calendar.*, count(dated.activity_date) AS row_count
    FROM calendar
    LEFT JOIN dated USING (table_name, activity_date)
    GROUP BY ALL
),
baselines AS (
    SELECT
        *,
        if(count(*) OVER earlier = 28, sum(row_count) OVER earlier / 28, NULL) AS baseline_mean,
        if(count(*) OVER earlier = 28, stddev_samp(row_count) OVER earlier, NULL) AS baseline_stddev
    FROM counts
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY activity_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    (row_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    coalesce(abs(z_score) > 3, row_count <> baseline_mean, false) AS is_anomaly
FROM baselines
