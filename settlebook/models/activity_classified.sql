-- Every event once per succeeded row of its charge, or once as an orphan.
SELECT
    balance_transaction_id, charge_id, event_at, charged_at, event_type, event_subtype,
    flow_direction, amount,
    if(event_subtype = 'charge', amount, -amount) AS net_amount,
    currency, amount_original_currency, charge_amount, expected_transfer_amount, charge_status,
    dbtenant_ids, addon_types, has_multiple_addon_types, is_currency_conversion_failed,
    charge_status IS NULL AS is_orphan_activity
FROM ${stage_activity}
LEFT JOIN ${charges_enriched} USING (charge_id)
