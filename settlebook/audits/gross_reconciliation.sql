-- The charges with events whose captures do not add up to their gross.
WITH captures AS (
    SELECT
        charge_id,
        count(*) FILTER (event_subtype = 'charge') AS capture_count,
        coalesce(sum(cents) FILTER (event_subtype = 'charge'), 0) AS captured
    FROM ${distinct_events}
    GROUP BY ALL
)
SELECT
    charge_id, charge_amount, capture_count,
    captured / 100 AS captured_amount,
    (captured - round(100 * charge_amount)) / 100 AS difference,
    CASE
        WHEN capture_count = 0 THEN 'no_charge_event'
        WHEN charge_amount IS NULL THEN 'no_gross'
        WHEN difference > 0 THEN 'over'
        WHEN difference < 0 THEN 'under'
    END AS break_type
FROM ${distinct_charges}
JOIN captures USING (charge_id)
WHERE break_type IS NOT NULL
