-- Each charge month's outflows by subtype and by the months they took to land.
WITH cells AS (
    SELECT
        charge_month,
        event_subtype,
        greatest(date_diff('month', charge_month, event_month), 0)::INTEGER AS lag_months,
        count(*) AS event_count,
        coalesce(sum(round(100 * amount)), 0) AS cents
    FROM ${ledger_events}
    WHERE days_since_charge IS NOT NULL AND revenue_category NOT IN ('gross_charge', 'other')
    GROUP BY ALL
),
accumulated AS (
    SELECT
        *,
        sum(cents) OVER (PARTITION BY charge_month, event_subtype ORDER BY lag_months) AS so_far,
        sum(cents) OVER (PARTITION BY charge_month, event_subtype) AS total
    FROM cells
)
SELECT
    * EXCLUDE (cents, so_far, total),
    cents / 100 AS amount,
    so_far / 100 AS cumulative_amount,
    if(total > 0, so_far / total, NULL) AS landed_share
FROM accumulated
