-- The journal keys of charges that do not lead back to them.
SELECT DISTINCT
    charge.charge_id,
    charge.journalentry_id,
    CASE
        WHEN charge.journalentry_id IS NULL THEN 'no_key'
        WHEN entry.journalentry_id IS NULL THEN 'missing_entry'
        WHEN entry.charge_id IS NULL THEN 'entry_without_charge'
        ELSE 'other_charge'
    END AS link_fault,
    entry.charge_id AS entry_charge_id,
    (SELECT count(*) FROM raw_journal_entries AS own WHERE own.charge_id = charge.charge_id)
        AS own_entry_count
FROM raw_charges AS charge
LEFT JOIN raw_journal_entries AS entry USING (journalentry_id)
WHERE (entry.charge_id = charge.charge_id) IS NOT TRUE
