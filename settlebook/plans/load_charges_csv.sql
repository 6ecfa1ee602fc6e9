-- The accepted lines of the charge feed, typed.
SELECT
    fields[1] AS charge_id,
    fields[2] AS platform_customer_id,
    fields[3] AS tenant_customer_id,
    fields[4]::DOUBLE AS charge_amount,
    fields[5] AS charge_status,
    fields[6]::TIMESTAMP AS created_at,
    fields[7] AS journalentry_id,
    fields[8]::DOUBLE AS expected_transfer_amount
FROM ${parsed_lines}
WHERE feed = 'charges' AND reason IS NULL
