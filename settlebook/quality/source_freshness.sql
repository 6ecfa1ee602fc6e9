-- The age of each feed's newest row at 22:00 on the day that the extract ends.
WITH newest (table_name, newest_at) AS (
    SELECT 'raw_charges', max(created_at) FROM raw_charges
    UNION ALL SELECT 'raw_activity', max(event_at) FROM raw_activity
)
SELECT
    *,
    epoch(TIMESTAMP '2026-01-01 22:00:00' - newest_at) / 3600 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
        AS status
FROM newest
