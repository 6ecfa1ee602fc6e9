-- The record lines of the three feeds with their unquoted fields and, if rejected, the reason.
WITH layouts (feed, kinds) AS (
    VALUES
        ('charges', ['text', 'text', 'text', 'amount', 'text', 'time', 'text', 'amount']),
        ('activity', ['text', 'text', 'time', 'text', 'text', 'amount', 'text', 'text', 'amount']),
        ('journal', ['text', 'text', 'text', 'text'])
),
split AS (
    SELECT
        *,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS is_well_quoted
    FROM export_lines
    JOIN layouts USING (feed)
    WHERE line_no <> 1 AND line <> ''
),
checked AS (
    SELECT
        *,
        is_well_quoted AND len(fields) = len(kinds) AS is_well_shaped,
        list_position([
            CASE
                WHEN fields[i] IS NULL OR kinds[i] = 'text' THEN true
                WHEN kinds[i] = 'amount'
                    THEN regexp_full_match(fields[i], '-?[0-9]{1,12}(\.[0-9]{1,2})?')
                ELSE length(fields[i]) = 19
                    AND try_cast(fields[i] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM fields[i]
            END
            FOR i IN generate_series(1, len(kinds))
        ], false) AS misfit
    FROM split
)
SELECT
    line_id, feed, file_name, line_no, fields,
    CASE WHEN NOT is_well_shaped THEN 'shape' WHEN misfit IS NOT NULL THEN 'value' END AS reason,
    if(is_well_shaped, misfit, NULL) AS bad_field
FROM checked
