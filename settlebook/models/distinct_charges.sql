-- One row per succeeded charge id: its earliest time, and the greatest of its other values.
SELECT
    charge_id,
    min(created_at) AS charged_at,
    max(charge_amount) AS charge_amount,
    max(expected_transfer_amount) AS expected_transfer_amount,
    max(platform_customer_id) AS platform_customer_id
FROM raw_charges
WHERE charge_status = 'succeeded'
GROUP BY ALL
