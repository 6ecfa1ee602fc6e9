-- Succeeded charge rows with the roll-up of their journal entries.
SELECT
    charge.* EXCLUDE (journalentry_id_at_creation),
    entries.* EXCLUDE (charge_id, distinct_addon_type_count),
    (distinct_addon_type_count > 1) IS TRUE AS has_multiple_addon_types,
    journal_entry_count IS NULL AS is_unmatched_charge
FROM ${stage_charges} AS charge
LEFT JOIN ${journal_rollup} AS entries USING (charge_id)
WHERE charge_status = 'succeeded'
