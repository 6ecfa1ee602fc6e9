-- Monthly revenue when the loaded feeds take the place of the raw tables.
WITH raw_charges AS (SELECT *, NULL AS loaded_at FROM ${load_charges_csv}),
raw_activity AS (SELECT *, NULL AS loaded_at FROM ${load_activity_csv}),
raw_journal_entries AS (FROM ${load_journal_csv})
FROM ${revenue_monthly}
