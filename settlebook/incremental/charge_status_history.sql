-- Each charge's runs of one status: first the stored one, then those of its notices.
WITH states AS (
    SELECT DISTINCT charge_id, charge_status, changed_at, change_id FROM charge_changes
    UNION ALL BY NAME
    SELECT charge_id, charge_status FROM raw_charges
    QUALIFY 1 = row_number() OVER (
        PARTITION BY charge_id ORDER BY loaded_at DESC, charge_status DESC
    )
),
starts AS (
    FROM states
    WINDOW history AS (PARTITION BY charge_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY row_number() OVER history = 1
        OR lag(charge_status) OVER history IS DISTINCT FROM charge_status
)
SELECT
    charge_id,
    (row_number() OVER periods)::INTEGER AS period_no,
    charge_status,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    lead(charge_id) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY charge_id ORDER BY changed_at NULLS FIRST, change_id)
