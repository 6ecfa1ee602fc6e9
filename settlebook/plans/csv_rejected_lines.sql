-- The lines that a load sets aside.
SELECT * EXCLUDE (fields) FROM ${parsed_lines} WHERE reason IS NOT NULL
