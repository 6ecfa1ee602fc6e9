-- Each tenant's disputed and refunded charges per month, with rates over three trailing months.
WITH charges AS (
    SELECT
        charge_id,
        date_trunc('month', min(created_at))::TIMESTAMP AS charge_month,
        bool_or(charge_status = 'disputed' OR event_subtype = 'dispute_fee') AS is_disputed,
        bool_or(charge_status = 'refunded' OR event_subtype = 'refund') AS is_refunded
    FROM raw_charges
    LEFT JOIN raw_activity USING (charge_id)
    WHERE charge_status IN ('succeeded', 'refunded', 'disputed') AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    dbtenant_id, charge_month,
    count(*) AS charge_count,
    count(*) FILTER (is_disputed) AS disputed_count,
    count(*) FILTER (is_refunded) AS refunded_count,
    sum(disputed_count) OVER recent / sum(charge_count) OVER recent AS dispute_rate_3m,
    sum(refunded_count) OVER recent / sum(charge_count) OVER recent AS refund_rate_3m
FROM charges
JOIN (SELECT DISTINCT charge_id, dbtenant_id FROM raw_journal_entries) USING (charge_id)
WHERE dbtenant_id IS NOT NULL
GROUP BY dbtenant_id, charge_month
WINDOW recent AS (PARTITION BY dbtenant_id ORDER BY charge_month RANGE INTERVAL 2 MONTH PRECEDING)
