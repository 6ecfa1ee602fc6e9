-- Alerts, charges and money per month and alert type.
SELECT
    date_trunc('month', event_at)::TIMESTAMP AS alert_month,
    alert_type,
    severity,
    count(*) AS alert_count,
    count(DISTINCT charge_id) AS charge_count,
    coalesce(sum(round(100 * amount)), 0) / 100 AS amount,
    max(amount) AS largest_amount
FROM ${quality_alerts}
GROUP BY ALL
