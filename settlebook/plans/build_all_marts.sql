-- The row count and the control total of each mart.
WITH amounts (mart, amount) AS (
    SELECT 'ledger_events', net_amount FROM ${ledger_events}
    UNION ALL SELECT 'charge_pnl', net_revenue FROM ${charge_pnl}
    UNION ALL SELECT 'revenue_monthly', net_revenue_settled FROM ${revenue_monthly}
    UNION ALL SELECT 'quality_alerts', amount FROM ${quality_alerts}
)
SELECT
    marts.mart,
    count(amounts.mart) AS row_count,
    coalesce(sum(round(100 * amount)), 0) / 100 AS control_total
FROM unnest(['ledger_events', 'charge_pnl', 'revenue_monthly', 'quality_alerts']) AS marts (mart)
LEFT JOIN amounts USING (mart)
GROUP BY ALL
