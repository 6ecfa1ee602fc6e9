-- The charge mart, rebuilt in full after both change feeds have been applied.
WITH changed_charges AS (
    FROM ${merge_charge_changes} WHERE last_change_id IS NOT NULL
    UNION ALL BY NAME
    FROM raw_charges ANTI JOIN charge_changes USING (charge_id)
),
changed_journal AS (FROM ${merge_journal_changes})
FROM (
    WITH raw_charges AS (FROM changed_charges), raw_journal_entries AS (FROM changed_journal)
    FROM ${charge_pnl}
)
