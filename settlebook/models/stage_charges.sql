-- Charges of every status under their staged names.
SELECT * EXCLUDE (loaded_at)
    RENAME (created_at AS charged_at, journalentry_id AS journalentry_id_at_creation)
FROM raw_charges
