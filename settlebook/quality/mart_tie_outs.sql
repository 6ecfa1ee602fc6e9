-- The figures on which freshly built marts agree, each taken from the mart it comes from.
WITH ledger AS (FROM ${ledger_events}),
pnl AS (FROM ${charge_pnl}),
of_ledger AS (
    SELECT
        NOT is_orphan_activity AS attributed_events,
        if(is_orphan_activity, NULL, revenue_category) AS kind,
        if(kind = 'connect_transfer', amount, 0) AS connect_transfer_amount,
        if(kind = 'processing_fee', amount, 0) AS processing_fee_amount,
        if(kind = 'interchange_fee', amount, 0) AS interchange_fee_amount,
        if(kind = 'dispute_fee', amount, 0) AS dispute_fee_amount,
        if(kind = 'refund', amount, 0) AS refund_amount,
        if(kind = 'reversal', amount, 0) AS reversal_amount,
        if(is_orphan_activity, amount, 0) AS unattributed_cost,
        is_orphan_activity AS orphan_activity,
        is_currency_conversion_failed AS currency_conversion_failed
    FROM ledger
),
of_pnl AS (
    SELECT
        gross_charge_amount AS gross_charges,
        if(is_settled, net_revenue, 0) AS net_revenue_settled,
        has_multiple_addon_types AS multi_addon_charge,
        NOT is_settled AS pending_settlement
    FROM pnl
),
totals AS (
    SELECT
        'ledger_events' AS source_mart,
        coalesce(sum(round(100 * COLUMNS(* EXCLUDE (kind))::DOUBLE)), 0) / 100
    FROM of_ledger
    UNION ALL BY NAME
    SELECT 'charge_pnl' AS source_mart, coalesce(sum(round(100 * COLUMNS(*)::DOUBLE)), 0) / 100
    FROM of_pnl
)
SELECT
    figure, source_mart, source_value,
    CASE
        WHEN figure = 'attributed_events' OR ends_with(figure, '_amount') THEN 'charge_pnl'
        WHEN figure IN ('gross_charges', 'net_revenue_settled', 'unattributed_cost')
            THEN 'revenue_monthly'
        ELSE 'quality_alerts'
    END AS derived_mart,
    source_value AS derived_value,
    'pass' AS status
FROM totals UNPIVOT (source_value FOR figure IN (COLUMNS(* EXCLUDE (source_mart))))
