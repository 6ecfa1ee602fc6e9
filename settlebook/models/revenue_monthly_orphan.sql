-- Orphan events per month, all of them booked as settled costs.
SELECT
    date_trunc('month', event_at)::TIMESTAMP AS recognized_month,
    'unattributed' AS addon_type,
    0::BIGINT AS charge_count, 0::BIGINT AS settled_charge_count,
    0::DOUBLE AS gross_charges, 0::DOUBLE AS gross_charges_settled,
    0::DOUBLE AS connect_transfers_out, 0::DOUBLE AS processing_fees, 0::DOUBLE AS interchange_fees,
    sum(if(event_subtype = 'dispute_fee', cents, 0)) / 100 AS dispute_fees,
    sum(if(event_subtype = 'refund', cents, 0)) / 100 AS refunds,
    0::DOUBLE AS reversals,
    sum(-cents) / 100 AS net_revenue_settled,
    0::DOUBLE AS net_revenue_in_flight, NULL::DOUBLE AS net_take_rate_settled
FROM (SELECT *, round(100 * amount) AS cents FROM ${orphaned_activity})
GROUP BY recognized_month
