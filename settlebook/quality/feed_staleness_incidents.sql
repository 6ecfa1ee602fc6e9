WITH dated AS (
    SELECT 'raw_charges' AS table_name, created_at AS row_time, loaded_at FROM raw_charges
    UNION ALL
    SELECT 'raw_activity', event_at, loaded_at FROM raw_activity
), known AS (
    SELECT DISTINCT table_name, loaded_at,
        max(row_time) OVER (PARTITION BY table_name ORDER BY loaded_at) AS newest_at
    FROM dated
    WHERE row_time IS NOT NULL
), checks AS (
    SELECT table_name,
        unnest(generate_series(
            date_trunc('hour', min(loaded_at)), TIMESTAMP '2026-01-02 22:00:00', INTERVAL 1 HOUR
        )) AS check_at
    FROM known
    GROUP BY table_name
), ages AS (
    SELECT checks.table_name, check_at, epoch(check_at - newest_at) / 3600 AS age
    FROM checks ASOF JOIN known ON checks.table_name = known.table_name AND check_at >= loaded_at
), runs AS (
    SELECT *, count(*) FILTER (age <= 24) OVER (PARTITION BY table_name ORDER BY check_at) AS run
    FROM ages
)
SELECT table_name, min(check_at) AS first_check_at, max(check_at) AS last_check_at,
    max(age) AS max_age_hours, if(max(age) > 48, 'error', 'warn') AS status,
    max(check_at) = TIMESTAMP '2026-01-02 22:00:00' AS is_open
FROM runs
WHERE age > 24
GROUP BY table_name, run
