-- The charge mart per month and addon list, added in whole cents.
WITH in_cents AS (
    SELECT
        charge_id, charge_month, addon_types, is_settled,
        round(100 * COLUMNS('_amount$|^net_revenue$'))
    FROM ${charge_pnl}
),
terms AS (
    SELECT
        *,
        if(is_settled, gross_charge_amount, 0) AS cleared,
        if(is_settled, net_revenue, 0) AS kept,
        if(is_settled, 0, gross_charge_amount - expected_transfer_amount) AS projected
    FROM in_cents
)
SELECT
    charge_month AS recognized_month,
    addon_types AS addon_type,
    count(DISTINCT charge_id) AS charge_count,
    count(*) FILTER (is_settled) AS settled_charge_count,
    sum(gross_charge_amount) / 100 AS gross_charges,
    sum(cleared) / 100 AS gross_charges_settled,
    sum(connect_transfer_amount) / 100 AS connect_transfers_out,
    sum(processing_fee_amount) / 100 AS processing_fees,
    sum(interchange_fee_amount) / 100 AS interchange_fees,
    sum(dispute_fee_amount) / 100 AS dispute_fees,
    sum(refund_amount) / 100 AS refunds,
    sum(reversal_amount) / 100 AS reversals,
    sum(kept) / 100 AS net_revenue_settled,
    sum(projected) / 100 AS net_revenue_in_flight,
    if(sum(cleared) > 0, sum(kept) / sum(cleared), NULL) AS net_take_rate_settled
FROM terms
GROUP BY ALL
