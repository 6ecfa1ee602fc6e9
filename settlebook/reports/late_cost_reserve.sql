-- The costs still to land on the last three months of 2025, at the rates of older months.
WITH months AS (
    SELECT
        charge_month, addon_types,
        date_diff('month', charge_month, TIMESTAMP '2025-12-01') AS months_old,
        coalesce(sum(round(100 * gross_charge_amount)), 0) AS gross
    FROM ${charge_pnl}
    WHERE charge_month < '2026-01-01'
    GROUP BY ALL
),
costs AS (
    SELECT
        charge_month, addon_types,
        date_diff('month', charge_month, event_month) AS months_later,
        sum(round(100 * amount)) AS cents
    FROM ${ledger_events}
    WHERE event_at < '2026-01-01'
        AND event_subtype IN ('processing_fee', 'interchange', 'dispute_fee', 'refund', 'reversal')
    GROUP BY ALL
),
lags AS (
    SELECT
        grid.*,
        coalesce(sum(cents), 0) AS landed,
        coalesce(sum(cents) FILTER (months_later = k), 0) AS at_lag
    FROM (SELECT *, unnest([1, 2, 3]) AS k FROM months) AS grid
    LEFT JOIN costs
        ON grid.charge_month = costs.charge_month
        AND grid.addon_types IS NOT DISTINCT FROM costs.addon_types
    GROUP BY ALL
),
rated AS (
    SELECT
        *,
        sum(at_lag) FILTER (months_old >= k) OVER (PARTITION BY addon_types, k) AS seen_cost,
        sum(gross) FILTER (months_old >= k) OVER (PARTITION BY addon_types, k) AS seen_gross
    FROM lags
)
SELECT
    charge_month, addon_types,
    gross / 100 AS gross_charges,
    landed / 100 AS landed_cost,
    gross / 100 * sum(if(k > months_old AND seen_gross > 0, seen_cost / seen_gross, 0) ORDER BY k)
        AS reserve
FROM rated
GROUP BY charge_month, addon_types, gross, landed
