-- The monthly mart per quarter, per year and overall, for each addon type and for all.
WITH periods AS (
    SELECT
        unnest(['quarter', 'year', 'all']) AS period_level,
        unnest([
            date_trunc('quarter', recognized_month), date_trunc('year', recognized_month), NULL
        ])::TIMESTAMP AS period_start,
        addon_type,
        coalesce(round(100 * COLUMNS('^(gross_charges|net_revenue)')), 0)
    FROM ${revenue_monthly}
)
SELECT
    period_level, period_start,
    grouping(addon_type) = 1 AS is_all_addons,
    addon_type,
    sum(COLUMNS('^(gross_charges|net_revenue)')) / 100,
    if(sum(gross_charges_settled) > 0, sum(net_revenue_settled) / sum(gross_charges_settled), NULL)
        AS net_take_rate_settled
FROM periods
GROUP BY period_level, period_start, ROLLUP (addon_type)
