-- The exact row count of every join key, which the heavy-key sketch approximates.
WITH keys (table_name, key_value) AS (
    SELECT 'raw_charges', platform_customer_id FROM raw_charges
    UNION ALL SELECT 'raw_activity', charge_id FROM raw_activity
    UNION ALL SELECT 'raw_journal_entries', dbtenant_id FROM raw_journal_entries
)
SELECT
    table_name, key_value,
    count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
