-- The null and the dangling keys of each relation between the raw tables.
WITH links (relation, link, is_found) AS (
    SELECT 'activity_to_charge', charge_id, charge_id IN (SELECT charge_id FROM raw_charges)
    FROM raw_activity
    UNION ALL
    SELECT 'charge_to_activity', charge_id, charge_id IN (SELECT charge_id FROM raw_activity)
    FROM raw_charges
    UNION ALL
    SELECT 'journal_to_charge', charge_id, charge_id IN (SELECT charge_id FROM raw_charges)
    FROM raw_journal_entries
    UNION ALL
    SELECT 'charge_to_journal', charge_id, charge_id IN (SELECT charge_id FROM raw_journal_entries)
    FROM raw_charges
    UNION ALL
    SELECT 'charge_to_entry', journalentry_id,
        journalentry_id IN (SELECT journalentry_id FROM raw_journal_entries)
    FROM raw_charges
)
SELECT
    relations.relation,
    count(links.relation) AS row_count,
    count(links.relation) - count(link) AS null_rows,
    count(link) FILTER (is_found IS NOT TRUE) AS dangling_rows,
    count(DISTINCT link) FILTER (is_found IS NOT TRUE) AS dangling_values
FROM unnest([
    'activity_to_charge', 'charge_to_activity', 'journal_to_charge', 'charge_to_journal',
    'charge_to_entry'
]) AS relations (relation)
LEFT JOIN links USING (relation)
GROUP BY ALL
