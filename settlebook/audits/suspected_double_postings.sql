-- The postings that follow a like one with another id within two minutes.
WITH postings AS (
    SELECT DISTINCT balance_transaction_id, charge_id, event_subtype, amount, event_at
    FROM raw_activity
)
SELECT
    *,
    lag(balance_transaction_id) OVER alike AS previous_transaction_id,
    epoch(event_at - lag(event_at) OVER alike) AS gap_seconds
FROM postings
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (
    PARTITION BY charge_id, event_subtype, amount ORDER BY event_at, balance_transaction_id
)
QUALIFY previous_transaction_id <> balance_transaction_id AND gap_seconds <= 120
