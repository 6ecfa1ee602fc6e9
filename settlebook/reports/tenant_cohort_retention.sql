-- Per addon and month of first use, the tenants that use it in each later month.
WITH uses AS (
    SELECT DISTINCT
        dbtenant_id, addon_type,
        date_trunc('month', created_at)::TIMESTAMP AS used_in,
        min(used_in) OVER (PARTITION BY dbtenant_id, addon_type) AS cohort_month
    FROM raw_journal_entries
    JOIN raw_charges USING (charge_id)
    WHERE charge_status = 'succeeded'
        AND created_at IS NOT NULL AND dbtenant_id IS NOT NULL AND addon_type IS NOT NULL
),
cohorts AS (
    SELECT addon_type, cohort_month, count(DISTINCT dbtenant_id) AS cohort_size
    FROM uses
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(
        generate_series(cohort_month, (SELECT max(used_in) FROM uses), INTERVAL 1 MONTH)
    ) AS used_in
    FROM cohorts
)
SELECT
    addon_type, cohort_month,
    date_diff('month', cohort_month, used_in)::INTEGER AS months_since,
    cohort_size,
    count(dbtenant_id) AS active_tenants,
    count(dbtenant_id) / cohort_size AS retention
FROM grid
LEFT JOIN uses USING (addon_type, cohort_month, used_in)
GROUP BY addon_type, cohort_month, used_in, cohort_size
