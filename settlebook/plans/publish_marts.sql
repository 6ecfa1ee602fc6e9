SELECT 1 AS run_no, mart, 'published' AS outcome, 1 AS visible_run_no, row_count, control_total
FROM ${build_all_marts}
