-- Classified events with their calendar fields and revenue category.
SELECT
    balance_transaction_id, charge_id, event_at, charged_at,
    date_trunc('month', event_at)::TIMESTAMP AS event_month,
    date_trunc('month', charged_at)::TIMESTAMP AS charge_month,
    event_at::DATE - charged_at::DATE AS days_since_charge,
    event_type, event_subtype, flow_direction,
    coalesce(category, 'other') AS revenue_category,
    amount, net_amount, amount_original_currency,
    amount_original_currency IS NOT NULL AS has_original_currency_amount,
    dbtenant_ids, addon_types, charge_amount, expected_transfer_amount, charge_status,
    is_currency_conversion_failed, has_multiple_addon_types, is_orphan_activity
FROM ${activity_classified}
LEFT JOIN ${revenue_categories} USING (event_subtype)
