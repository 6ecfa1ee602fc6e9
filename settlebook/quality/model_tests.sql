-- The result of each declared test on the views and marts.
WITH cells AS (
    SELECT 'stage_charges' AS model, charge_id, charged_at::VARCHAR AS charged_at, charge_status
    FROM ${stage_charges}
    UNION ALL BY NAME
    SELECT 'stage_activity' AS model, balance_transaction_id, event_at::VARCHAR AS event_at
    FROM ${stage_activity}
    UNION ALL BY NAME
    SELECT 'stage_journal' AS model, journalentry_id, dbtenant_id, addon_type FROM ${stage_journal}
    UNION ALL BY NAME
    SELECT 'charges_enriched' AS model, charge_id FROM ${charges_enriched}
    UNION ALL BY NAME
    SELECT 'activity_classified' AS model, balance_transaction_id FROM ${activity_classified}
    UNION ALL BY NAME
    SELECT 'ledger_events' AS model, balance_transaction_id, event_at::VARCHAR AS event_at
    FROM ${ledger_events}
    UNION ALL BY NAME
    SELECT 'charge_pnl' AS model, charge_id FROM ${charge_pnl}
),
counts AS (
    SELECT model, column_name, cell, count(*) AS copies
    FROM cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
),
declared (model, column_name, tests) AS (
    VALUES
        ('stage_charges', 'charge_id', ['unique', 'not_null']),
        ('stage_charges', 'charged_at', ['not_null']),
        ('stage_charges', 'charge_status', ['accepted_values']),
        ('stage_activity', 'balance_transaction_id', ['unique', 'not_null']),
        ('stage_activity', 'event_at', ['not_null']),
        ('stage_journal', 'journalentry_id', ['unique', 'not_null']),
        ('stage_journal', 'dbtenant_id', ['not_null']),
        ('stage_journal', 'addon_type', ['not_null', 'accepted_values']),
        ('charges_enriched', 'charge_id', ['unique', 'not_null']),
        ('activity_classified', 'balance_transaction_id', ['unique', 'not_null']),
        ('ledger_events', 'balance_transaction_id', ['unique', 'not_null']),
        ('ledger_events', 'event_at', ['not_null']),
        ('charge_pnl', 'charge_id', ['unique', 'not_null'])
)
SELECT
    model, column_name, test,
    CASE test
        WHEN 'not_null' THEN coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT
        WHEN 'accepted_values' THEN count(cell) FILTER (NOT list_contains(accepted, cell))
        ELSE count(cell) FILTER (copies > 1)
    END AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared)
LEFT JOIN counts USING (model, column_name)
LEFT JOIN ${accepted_values} USING (column_name)
GROUP BY model, column_name, test
