-- The journal after the latest change to each entry.
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id AS last_change_id
FROM journal_changes
QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
    PARTITION BY journalentry_id ORDER BY changed_at DESC, change_id DESC
)
UNION ALL BY NAME
SELECT * FROM raw_journal_entries ANTI JOIN journal_changes USING (journalentry_id)
