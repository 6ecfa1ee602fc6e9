-- The accepted lines of the activity feed, typed.
SELECT
    fields[1] AS balance_transaction_id,
    fields[2] AS charge_id,
    fields[3]::TIMESTAMP AS event_at,
    fields[4] AS event_type,
    fields[5] AS event_subtype,
    fields[6]::DOUBLE AS amount,
    fields[7] AS flow_direction,
    fields[8] AS currency,
    fields[9]::DOUBLE AS amount_original_currency
FROM ${parsed_lines}
WHERE feed = 'activity' AND reason IS NULL
