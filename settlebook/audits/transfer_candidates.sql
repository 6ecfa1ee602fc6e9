-- Every pair of a lost transfer and an open charge that could be matched, best pairs first.
WITH transfers AS (FROM raw_activity WHERE event_subtype = 'connect_transfer'),
lost AS (
    SELECT balance_transaction_id, min(event_at) + INTERVAL 5 HOUR AS sent_at, max(amount) AS amount
    FROM transfers
    WHERE charge_id IS NULL
    GROUP BY ALL
),
waiting AS (FROM ${distinct_charges} ANTI JOIN transfers USING (charge_id))
SELECT balance_transaction_id, charge_id, amount, epoch(sent_at - charged_at) AS gap_seconds
FROM lost
JOIN waiting ON amount = expected_transfer_amount
WHERE sent_at BETWEEN charged_at AND charged_at + INTERVAL 720 HOUR
ORDER BY gap_seconds, balance_transaction_id, charge_id
