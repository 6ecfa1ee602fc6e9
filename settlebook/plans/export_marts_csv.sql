-- The nulls and the empty texts in each column of the marts.
-- An empty mart is padded with a row that does not count, so that its columns are still listed.
WITH ledger AS (SELECT *, true AS counts FROM ${ledger_events}),
pnl AS (SELECT *, true AS counts FROM ${charge_pnl}),
monthly AS (SELECT *, true AS counts FROM ${revenue_monthly}),
alerts AS (SELECT *, true AS counts FROM ${quality_alerts}),
records (mart, record) AS (
    SELECT 'ledger_events', to_json(ledger) FROM (SELECT 1) LEFT JOIN ledger ON true
    UNION ALL SELECT 'charge_pnl', to_json(pnl) FROM (SELECT 1) LEFT JOIN pnl ON true
    UNION ALL SELECT 'revenue_monthly', to_json(monthly) FROM (SELECT 1) LEFT JOIN monthly ON true
    UNION ALL SELECT 'quality_alerts', to_json(alerts) FROM (SELECT 1) LEFT JOIN alerts ON true
),
cells AS (
    SELECT
        mart,
        (record ->> 'counts') IS NOT NULL AS counts,
        unnest(json_keys(record)) AS column_name,
        generate_subscripts(json_keys(record), 1)::INTEGER AS column_no,
        unnest(record ->> '$.*') AS cell
    FROM records
)
SELECT
    mart, column_name, column_no,
    count(*) FILTER (counts) AS row_count,
    count(*) FILTER (counts AND cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count
FROM cells
WHERE column_name <> 'counts'
GROUP BY ALL
