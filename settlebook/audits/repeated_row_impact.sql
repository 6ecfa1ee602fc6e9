-- Monthly revenue as reported, and from only the last-loaded row of each charge and transaction.
WITH clean_charges AS (FROM ${latest_charges}),
clean_activity AS (SELECT * RENAME (last_loaded_at AS loaded_at) FROM ${upsert_activity}),
clean AS (
    WITH raw_charges AS (FROM clean_charges), raw_activity AS (FROM clean_activity)
    FROM ${revenue_monthly}
),
sides AS (
    SELECT
        recognized_month, is_clean,
        coalesce(round(100 * gross_charges), 0) AS gross,
        coalesce(round(100 * net_revenue_settled), 0) AS net
    FROM (SELECT *, true AS is_clean FROM clean UNION ALL SELECT *, false FROM ${revenue_monthly})
)
SELECT
    recognized_month,
    sum(if(is_clean, 0, gross)) / 100 AS reported_gross,
    sum(if(is_clean, gross, 0)) / 100 AS clean_gross,
    sum(if(is_clean, 0, net)) / 100 AS reported_net_settled,
    sum(if(is_clean, net, 0)) / 100 AS clean_net_settled,
    sum(if(is_clean, -net, net)) / 100 AS net_distortion
FROM sides
GROUP BY ALL
