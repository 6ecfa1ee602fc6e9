-- The succeeded charges without any event, aged at the end of the extract.
SELECT charge_id, charged_at, charge_amount, DATE '2026-01-01' - charged_at::DATE AS age_days
FROM ${distinct_charges}
ANTI JOIN raw_activity USING (charge_id)
