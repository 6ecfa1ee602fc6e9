-- From the ledger's signed total to reported revenue, one named difference at a time.
WITH terms AS (
    SELECT
        if(is_orphan_activity, event_month, charge_month) AS recognized_month,
        net_amount AS ledger_net,
        if(NOT is_orphan_activity AND event_subtype = 'charge', -amount, 0) AS gross_basis,
        if(NOT is_orphan_activity AND revenue_category = 'other', amount, 0) AS other_events,
        if(is_orphan_activity AND event_subtype = 'charge', -2 * amount, 0) AS orphan_charges
    FROM ${ledger_events}
    UNION ALL BY NAME
    SELECT
        charge_month AS recognized_month,
        gross_charge_amount AS gross_basis,
        if(
            is_settled,
            0,
            coalesce(gross_charge_amount - expected_transfer_amount, 0) - coalesce(net_revenue, 0)
        ) AS in_flight_projection
    FROM ${charge_pnl}
    UNION ALL BY NAME
    SELECT recognized_month, unnest([net_revenue_settled, net_revenue_in_flight]) AS reported_net
    FROM ${revenue_monthly}
),
months AS (
    SELECT recognized_month, coalesce(sum(round(100 * COLUMNS(* EXCLUDE (recognized_month)))), 0)
    FROM terms
    GROUP BY recognized_month
)
SELECT
    recognized_month,
    COLUMNS(* EXCLUDE (recognized_month)) / 100,
    (reported_net - ledger_net - gross_basis - other_events - orphan_charges - in_flight_projection)
        / 100 AS unexplained
FROM months
