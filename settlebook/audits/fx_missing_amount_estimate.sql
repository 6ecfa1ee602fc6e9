-- Failed conversions with the latest daily rate that their currency's other events imply.
WITH rates AS (
    SELECT
        currency,
        event_at::DATE AS rate_date,
        sum(round(100 * amount_original_currency)) / sum(round(100 * amount)) AS rate
    FROM raw_activity
    WHERE amount > 0 AND amount_original_currency > 0 AND event_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    balance_transaction_id, event_at, failed.currency, amount, rate_date, rate,
    amount * rate AS estimated_original_amount
FROM (FROM raw_activity WHERE currency <> 'USD' AND amount_original_currency IS NULL) AS failed
ASOF LEFT JOIN rates ON failed.currency = rates.currency AND event_at::DATE >= rate_date
