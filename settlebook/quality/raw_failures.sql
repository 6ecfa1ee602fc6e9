-- One row for each raw row and each declared test that it fails.
SELECT table_name, row_no, record_id, column_name, test, cell
FROM ${raw_cells}
JOIN ${declared_raw_tests} USING (table_name, column_name)
LEFT JOIN ${accepted_values} USING (column_name)
QUALIFY CASE test
    WHEN 'not_null' THEN cell IS NULL
    WHEN 'accepted_values' THEN NOT list_contains(accepted, cell)
    ELSE count(cell) OVER (PARTITION BY table_name, column_name, test, cell) > 1
END
