-- Nulls, distinct values, skew and length of each raw column.
WITH declared AS (
    SELECT 'raw_charges' AS table_name, * FROM (DESCRIBE raw_charges)
    UNION ALL SELECT 'raw_activity', * FROM (DESCRIBE raw_activity)
    UNION ALL SELECT 'raw_journal_entries', * FROM (DESCRIBE raw_journal_entries)
),
counts AS (SELECT table_name, column_name, cell, count(*) AS copies FROM ${raw_cells} GROUP BY ALL)
SELECT
    table_name, column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, copies)) AS top_count,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared
LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
