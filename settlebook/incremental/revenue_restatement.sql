-- Each month's revenue from the rows loaded before its close, against today's figure.
-- Every close gets its own copy of the tables, told apart by a suffix on the charge ids.
WITH closes AS (
    SELECT DISTINCT
        date_trunc('month', moment)::TIMESTAMP AS month_start,
        month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed_at
    FROM (SELECT created_at FROM raw_charges UNION SELECT event_at FROM raw_activity) AS t (moment)
),
known_charges AS (
    SELECT * REPLACE (charge_id || closed_at AS charge_id)
    FROM raw_charges JOIN closes ON loaded_at < closed_at
    WHERE charge_status = 'succeeded'
),
known_activity AS (
    SELECT * REPLACE (charge_id || closed_at AS charge_id)
    FROM raw_activity JOIN closes ON loaded_at < closed_at
),
known_journal AS (
    SELECT * REPLACE (charge_id || closed_at AS charge_id)
    FROM raw_journal_entries
    JOIN (
        SELECT DISTINCT charge_id, date_trunc('month', created_at) AS month_start FROM raw_charges
    ) USING (charge_id)
    JOIN closes USING (month_start)
),
closed_attributed AS (
    WITH raw_charges AS (FROM known_charges WHERE date_trunc('month', created_at) = month_start),
    raw_activity AS (FROM known_activity),
    raw_journal_entries AS (FROM known_journal)
    FROM ${revenue_monthly_attributed}
),
closed_orphan AS (
    WITH raw_charges AS (FROM known_charges),
    raw_activity AS (FROM known_activity WHERE date_trunc('month', event_at) = month_start)
    FROM ${revenue_monthly_orphan}
),
sides AS (
    SELECT
        recognized_month, addon_type, is_current,
        coalesce(round(100 * net_revenue_settled), 0) AS settled,
        coalesce(round(100 * net_revenue_in_flight), 0) AS in_flight
    FROM (
        SELECT *, true AS is_current FROM ${revenue_monthly}
        UNION ALL SELECT *, false FROM closed_attributed
        UNION ALL SELECT *, false FROM closed_orphan
    )
)
SELECT
    recognized_month, addon_type,
    sum(if(is_current, 0, settled)) / 100 AS closed_net_settled,
    sum(if(is_current, settled, 0)) / 100 AS current_net_settled,
    sum(if(is_current, 0, in_flight)) / 100 AS closed_in_flight,
    sum(if(is_current, in_flight, 0)) / 100 AS current_in_flight,
    sum(if(is_current, 1, -1) * (settled + in_flight)) / 100 AS restated_amount
FROM sides
WHERE recognized_month IS NOT NULL
GROUP BY ALL
