-- Monthly totals of the ledger as of 1 July 2025, with June 2025 taken from today's ledger.
WITH early_charges AS (FROM raw_charges WHERE loaded_at < '2025-07-01'),
early_activity AS (FROM raw_activity WHERE loaded_at < '2025-07-01'),
early_ledger AS (
    WITH raw_charges AS (FROM early_charges), raw_activity AS (FROM early_activity)
    FROM ${ledger_events}
),
backfilled AS (
    FROM early_ledger WHERE event_month IS DISTINCT FROM '2025-06-01'
    UNION ALL
    FROM ${ledger_events} WHERE event_month = '2025-06-01'
)
SELECT
    event_month,
    count(*) AS event_count,
    count(*) FILTER (is_orphan_activity) AS orphan_count,
    coalesce(sum(round(100 * net_amount)), 0) / 100 AS net_amount,
    event_month IS NOT DISTINCT FROM '2025-06-01' AS is_backfilled
FROM backfilled
GROUP BY event_month
