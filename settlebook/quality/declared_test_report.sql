-- The results of all declared tests, on the raw tables and on the models.
FROM ${raw_table_tests}
UNION ALL
FROM ${model_tests}
