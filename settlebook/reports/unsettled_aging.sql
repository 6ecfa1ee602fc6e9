-- The unsettled charges per tenant list and age band, at the end of the extract.
WITH waiting AS (
    SELECT
        dbtenant_ids, charged_at,
        DATE '2026-01-01' - charged_at::DATE AS days_old,
        round(100 * gross_charge_amount) AS gross,
        round(100 * expected_transfer_amount) AS expected
    FROM ${charge_pnl}
    WHERE NOT is_settled
)
SELECT
    dbtenant_ids,
    CASE
        WHEN days_old <= 7 THEN '0-7'
        WHEN days_old <= 30 THEN '8-30'
        WHEN days_old <= 90 THEN '31-90'
        WHEN days_old > 90 THEN 'over_90'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS charge_count,
    count(*) - count(expected) AS no_estimate_count,
    coalesce(sum(gross), 0) / 100 AS gross_charges,
    coalesce(sum(expected), 0) / 100 AS expected_transfers,
    coalesce(sum(gross - expected), 0) / 100 AS net_revenue_in_flight,
    min(charged_at) AS oldest_charged_at
FROM waiting
GROUP BY ALL
