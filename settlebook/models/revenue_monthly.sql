-- Attributed and unattributed revenue in one table.
FROM ${revenue_monthly_attributed}
UNION ALL
FROM ${revenue_monthly_orphan}
