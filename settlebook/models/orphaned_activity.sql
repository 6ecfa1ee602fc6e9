-- The activity rows without a succeeded charge.
SELECT * FROM raw_activity
ANTI JOIN (FROM raw_charges WHERE charge_status = 'succeeded') USING (charge_id)
