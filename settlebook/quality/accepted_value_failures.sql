-- The unexpected values in the enumerated raw columns.
SELECT
    table_name, column_name, cell AS bad_value, count(*) AS row_count, min(record_id) AS example_id
FROM ${raw_failures}
WHERE test = 'accepted_values'
GROUP BY ALL
