-- The platform's and the charge's balance after every event.
SELECT
    balance_transaction_id, charge_id, event_at,
    net / 100 AS net_amount,
    sum(net) OVER (ORDER BY event_at NULLS LAST, balance_transaction_id) / 100 AS platform_balance,
    sum(net) FILTER (charge_id IS NOT NULL) OVER (
        PARTITION BY charge_id ORDER BY event_at NULLS LAST, balance_transaction_id
    ) / 100 AS charge_balance
FROM (
    SELECT *, coalesce(round(100 * if(event_subtype = 'charge', amount, -amount))::BIGINT, 0) AS net
    FROM raw_activity
)
