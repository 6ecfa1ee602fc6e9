-- The accepted lines of the journal feed.
SELECT
    fields[1] AS journalentry_id,
    fields[2] AS charge_id,
    fields[3] AS dbtenant_id,
    fields[4] AS addon_type
FROM ${parsed_lines}
WHERE feed = 'journal' AND reason IS NULL
