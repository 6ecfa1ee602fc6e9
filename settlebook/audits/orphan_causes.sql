-- Each orphan event with its cause, and the status or the likely id of its charge.
WITH spellings AS (
    SELECT
        charge_id,
        translate(trim(charge_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS spelling
    FROM (SELECT charge_id FROM raw_charges UNION SELECT charge_id FROM raw_activity)
),
lookalikes AS (
    SELECT spelling, min(charge_id) AS lookalike
    FROM spellings SEMI JOIN raw_charges USING (charge_id)
    GROUP BY ALL
),
statuses AS (
    SELECT charge_id, max(charge_status) AS charge_status, true AS is_known
    FROM raw_charges
    GROUP BY charge_id
)
SELECT
    balance_transaction_id, charge_id, event_at, event_subtype, amount,
    CASE
        WHEN charge_id IS NULL THEN 'no_charge_id'
        WHEN is_known THEN 'not_succeeded'
        WHEN lookalike IS NOT NULL THEN 'misspelt_id'
        ELSE 'unknown_charge'
    END AS cause,
    charge_status,
    if(cause = 'misspelt_id', lookalike, NULL) AS suggested_charge_id
FROM ${orphaned_activity}
LEFT JOIN statuses USING (charge_id)
LEFT JOIN spellings USING (charge_id)
LEFT JOIN lookalikes USING (spelling)
