-- The keys that recur in a raw table, with their rows and their distinct versions.
WITH records AS (
    SELECT table_name, row_no, record_id, list(cell ORDER BY column_name) AS version
    FROM ${raw_cells}
    WHERE column_name <> 'loaded_at' AND record_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name,
    record_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT version) AS version_count
FROM records
GROUP BY ALL
HAVING row_count > 1
