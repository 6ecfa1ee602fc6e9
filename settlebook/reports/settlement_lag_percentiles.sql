-- Percentiles of the days to the first transfer, picked from each group's sorted lags.
WITH groups AS (
    SELECT
        charge_month, addon_types,
        count(*) AS charge_count,
        count(days_to_first_transfer) AS measured_count,
        list(days_to_first_transfer ORDER BY days_to_first_transfer NULLS LAST) AS lags
    FROM ${charge_pnl}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags),
    lags[(50 * measured_count + 99) // 100] AS p50_days,
    lags[(90 * measured_count + 99) // 100] AS p90_days,
    lags[(99 * measured_count + 99) // 100] AS p99_days,
    list_max(lags) AS max_days,
    list_sum(lags) / measured_count AS mean_days
FROM groups
