WITH pnl AS ${charge_pnl}, monthly AS ${revenue_monthly},
results (test_name, tested_rows, failures, severity) AS (
    SELECT 'subtype_known', count(*),
        count(DISTINCT event_subtype) FILTER (event_subtype NOT IN (
            'charge', 'processing_fee', 'interchange', 'connect_transfer', 'dispute_fee', 'refund',
            'reversal')),
        'fail'
    FROM raw_activity
    UNION ALL
    SELECT 'charge_known', count(*),
        count(charge_id) FILTER (charge_id NOT IN (
            SELECT charge_id FROM raw_charges WHERE charge_id IS NOT NULL)),
        'warn'
    FROM raw_activity
    UNION ALL
    SELECT 'entry_once', coalesce(sum(n), 0),
        count(charge_id || dbtenant_id || addon_type) FILTER (n > 1), 'warn'
    FROM (
        SELECT charge_id, dbtenant_id, addon_type, count(*) AS n
        FROM raw_journal_entries GROUP BY ALL
    )
    UNION ALL
    SELECT 'estimate_present', count(*), count(*) - count(expected_transfer_amount), 'fail'
    FROM pnl WHERE NOT is_settled
    UNION ALL
    SELECT 'month_once', coalesce(sum(n), 0),
        count(addon_type) FILTER (n > 1 AND recognized_month IS NOT NULL), 'fail'
    FROM (SELECT recognized_month, addon_type, count(*) AS n FROM monthly GROUP BY ALL)
)
SELECT test_name, tested_rows::BIGINT AS tested_rows, failures,
    if(failures = 0, 'pass', severity) AS status
FROM results
