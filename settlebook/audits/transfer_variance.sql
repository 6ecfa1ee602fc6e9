-- Actual against expected transfers per billing account.
WITH compared AS (
    SELECT
        charge_id,
        platform_customer_id,
        round(100 * expected_transfer_amount) AS expected,
        sum(cents) AS actual
    FROM ${distinct_charges}
    JOIN ${distinct_events} USING (charge_id)
    WHERE event_subtype = 'connect_transfer' AND cents IS NOT NULL AND expected IS NOT NULL
    GROUP BY ALL
)
SELECT
    platform_customer_id,
    count(*) AS charge_count,
    count(*) FILTER (actual = expected) AS exact_count,
    sum(expected) / 100 AS expected_total,
    sum(actual) / 100 AS actual_total,
    sum(actual - expected) / 100 AS total_error,
    sum(abs(actual - expected)) / count(*) / 100 AS mean_absolute_error,
    max(abs(actual - expected)) / 100 AS max_absolute_error
FROM compared
GROUP BY ALL
