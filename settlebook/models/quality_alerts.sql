-- One row per issue, with the severity and the explanation of its kind.
WITH kinds (alert_type, severity, explanation) AS (
    VALUES
        ('orphan_activity', 'warning',
         'No succeeded charge has this charge id, so the money is booked as unattributed.'),
        ('currency_conversion_failed', 'warning',
         'The foreign-currency amount was not recorded, so the dollar amount cannot be verified.'),
        ('missing_journal_entry', 'warning',
         'The journal does not mention this charge, so it is reported without tenant or addon.'),
        ('multi_addon_charge', 'info',
         'One payment covers {}, and the source does not say how much belongs to each.'),
        ('pending_settlement', 'info',
         'The tenant has not been paid out, so the net revenue of this charge is still too high.')
),
subjects AS (
    SELECT
        balance_transaction_id, charge_id, event_at, event_subtype, amount, addon_types,
        dbtenant_ids,
        unnest([
            if(is_orphan_activity, 'orphan_activity', NULL),
            if(is_currency_conversion_failed, 'currency_conversion_failed', NULL)
        ]) AS alert_type
    FROM ${activity_classified}
    UNION ALL BY NAME
    SELECT
        charge_id, charged_at AS event_at, gross_charge_amount AS amount, addon_types, dbtenant_ids,
        unnest([
            if(has_multiple_addon_types, 'multi_addon_charge', NULL),
            if(is_settled, NULL, 'pending_settlement')
        ]) AS alert_type
    FROM ${charge_pnl}
    UNION ALL BY NAME
    SELECT
        charge_id, charged_at AS event_at, charge_amount AS amount,
        if(is_unmatched_charge, 'missing_journal_entry', NULL) AS alert_type
    FROM ${charges_enriched}
)
SELECT
    alert_type,
    severity,
    subjects.* EXCLUDE (alert_type),
    replace(explanation, '{}', coalesce(addon_types, '')) AS description
FROM kinds
JOIN subjects USING (alert_type)
