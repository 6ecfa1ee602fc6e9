-- The result of each declared test on the raw tables.
SELECT
    table_name, column_name, test,
    if(test = 'not_null', count(row_no), count(DISTINCT cell)) AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM ${declared_raw_tests}
LEFT JOIN ${raw_failures} USING (table_name, column_name, test)
GROUP BY table_name, column_name, test
