-- The alerts on charges without a journal entry.
FROM ${quality_alerts} WHERE alert_type = 'missing_journal_entry'
