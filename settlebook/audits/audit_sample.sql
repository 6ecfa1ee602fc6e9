-- The transactions that hold one of 500 evenly spaced cents when all are laid end to end.
WITH items AS (
    SELECT
        balance_transaction_id,
        round(100 * max(abs(amount)))::BIGINT AS size_cents,
        (sum(size_cents) OVER (ORDER BY balance_transaction_id))::BIGINT AS last_cent
    FROM raw_activity
    GROUP BY balance_transaction_id
    HAVING size_cents > 0
),
draws AS (
    SELECT (2 * k + 1) * (SELECT sum(size_cents) FROM items) // 1000 + 1 AS cent
    FROM range(500) AS numbers (k)
)
SELECT items.*, count(*) AS hits
FROM items
JOIN draws ON cent > last_cent - size_cents AND cent <= last_cent
GROUP BY ALL
