-- Totals over all pairs of an event and a succeeded charge row, added in whole cents.
WITH totals AS (
    SELECT
        charge_id,
        created_at,
        round(100 * max(charge_amount)) AS gross,
        max(expected_transfer_amount) AS expected_transfer_amount,
        [
            sum(if(event_subtype = 'connect_transfer', cents, 0)),
            sum(if(event_subtype = 'processing_fee', cents, 0)),
            sum(if(event_subtype = 'interchange', cents, 0)),
            sum(if(event_subtype = 'dispute_fee', cents, 0)),
            sum(if(event_subtype = 'refund', cents, 0)),
            sum(if(event_subtype = 'reversal', cents, 0))
        ] AS paid,
        list(event_at) FILTER (event_subtype = 'connect_transfer') AS transfers,
        count(*) AS pairs,
        max(is_currency_conversion_failed) AS is_unconverted
    FROM (SELECT *, round(100 * amount) AS cents FROM ${stage_activity})
    JOIN raw_charges USING (charge_id)
    WHERE charge_status = 'succeeded'
    GROUP BY ALL
),
netted AS (
    SELECT *, gross - (paid[1] + paid[2] + paid[3] + paid[4] + paid[5] + paid[6]) AS net
    FROM totals
)
SELECT
    charge_id,
    created_at AS charged_at,
    date_trunc('month', created_at)::TIMESTAMP AS charge_month,
    dbtenant_ids,
    addon_types,
    'succeeded' AS charge_status,
    gross / 100 AS gross_charge_amount,
    expected_transfer_amount,
    paid[1] / 100 AS connect_transfer_amount,
    paid[2] / 100 AS processing_fee_amount,
    paid[3] / 100 AS interchange_fee_amount,
    paid[4] / 100 AS dispute_fee_amount,
    paid[5] / 100 AS refund_amount,
    paid[6] / 100 AS reversal_amount,
    net / 100 AS net_revenue,
    if(gross > 0, net / gross, NULL) AS net_take_rate,
    transfers IS NOT NULL AS is_settled,
    list_min(transfers)::DATE - created_at::DATE AS days_to_first_transfer,
    pairs AS event_count,
    is_unconverted AS is_original_currency_amount_missing,
    (distinct_addon_type_count > 1) IS TRUE AS has_multiple_addon_types
FROM netted
LEFT JOIN ${journal_rollup} USING (charge_id)
