-- Each month's ten largest tenants by settled net revenue, with their rank a month earlier.
WITH ranked AS (
    SELECT
        charge_month,
        (row_number() OVER league)::INTEGER AS tenant_rank,
        dbtenant_id,
        net_revenue_settled,
        if(total > 0, net / total, NULL) AS revenue_share,
        if(total > 0, sum(net) OVER league / total, NULL) AS cumulative_share
    FROM (
        SELECT
            *,
            round(100 * net_revenue_settled) AS net,
            sum(net) OVER (PARTITION BY charge_month) AS total
        FROM ${tenant_monthly_revenue}
        WHERE dbtenant_id IS NOT NULL AND charge_month IS NOT NULL
    )
    WINDOW league AS (PARTITION BY charge_month ORDER BY net DESC, dbtenant_id)
)
SELECT ranked.*, earlier.tenant_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.dbtenant_id = ranked.dbtenant_id
    AND earlier.charge_month + INTERVAL 1 MONTH = ranked.charge_month
WHERE ranked.tenant_rank <= 10
