-- The raw rows that fail any declared test, each with all of its failures.
SELECT table_name, record_id, string_agg(failure, ',' ORDER BY failure) AS failed_tests
FROM (SELECT *, column_name || ':' || test AS failure FROM ${raw_failures})
GROUP BY table_name, record_id, row_no
