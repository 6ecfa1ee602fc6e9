-- Each failed charge with the payer's first success of the same amount within a week.
WITH successes AS (FROM raw_charges WHERE charge_status = 'succeeded' AND created_at IS NOT NULL),
failures AS (
    SELECT charge_id, created_at AS failed_at, tenant_customer_id, charge_amount
    FROM raw_charges
    ANTI JOIN successes USING (charge_id)
    WHERE charge_status = 'failed' AND created_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY charge_id ORDER BY created_at, tenant_customer_id, charge_amount
    )
)
SELECT
    failures.*,
    paid.charge_id AS recovered_by,
    epoch(paid.created_at - failed_at) / 3600 AS hours_to_recovery
FROM failures
LEFT JOIN successes AS paid
    ON paid.tenant_customer_id = failures.tenant_customer_id
    AND paid.charge_amount = failures.charge_amount
    AND paid.created_at > failed_at
    AND paid.created_at <= failed_at + INTERVAL 168 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY failures.charge_id ORDER BY paid.created_at, paid.charge_id
)
