-- The succeeded charges that were due before 2026 and had no transfer within seven days.
WITH transfers AS (
    SELECT charge_id, min(event_at) + INTERVAL 5 HOUR AS first_transfer_at
    FROM raw_activity
    WHERE event_subtype = 'connect_transfer'
    GROUP BY ALL
)
SELECT
    charge_id,
    charged_at,
    charged_at + INTERVAL 168 HOUR AS due_at,
    first_transfer_at,
    if(first_transfer_at IS NULL, 'missing', 'late') AS settlement_state
FROM ${distinct_charges}
LEFT JOIN transfers USING (charge_id)
WHERE due_at < '2026-01-01' AND (first_transfer_at <= due_at) IS NOT TRUE
