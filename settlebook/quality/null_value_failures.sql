-- The raw records that fail a not-null test.
SELECT table_name, column_name, record_id, count(*) AS row_count
FROM ${raw_failures}
WHERE test = 'not_null'
GROUP BY ALL
