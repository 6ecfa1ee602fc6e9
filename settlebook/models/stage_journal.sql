-- The journal, unchanged.
SELECT * FROM raw_journal_entries
