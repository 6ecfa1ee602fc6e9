-- Every cell of the raw tables as text, with the number and the id of its row.
WITH records (table_name, record_id, record) AS (
    SELECT 'raw_charges', charge_id, to_json(source) FROM raw_charges AS source
    UNION ALL
    SELECT 'raw_activity', balance_transaction_id, to_json(source) FROM raw_activity AS source
    UNION ALL
    SELECT 'raw_journal_entries', journalentry_id, to_json(source)
    FROM raw_journal_entries AS source
),
cells AS (
    SELECT
        table_name, record_id, row_no,
        unnest(json_keys(record)) AS column_name,
        unnest(record -> '$.*') AS content
    FROM (SELECT *, row_number() OVER () AS row_no FROM records)
)
SELECT * EXCLUDE (content), if(content = '-0.0', '0.0', content ->> '$') AS cell FROM cells
