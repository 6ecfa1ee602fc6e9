-- Settled net revenue per addon type and calendar month, with its growth and year-to-date total.
WITH monthly AS (FROM ${revenue_monthly} WHERE recognized_month IS NOT NULL),
calendar AS (
    SELECT addon_type, unnest((
        SELECT generate_series(min(recognized_month), max(recognized_month), INTERVAL 1 MONTH)
        FROM monthly
    )) AS recognized_month
    FROM (SELECT DISTINCT addon_type FROM monthly)
),
series AS (
    SELECT recognized_month, addon_type, coalesce(sum(round(100 * net_revenue_settled)), 0) AS net
    FROM (FROM calendar UNION ALL BY NAME FROM monthly)
    GROUP BY ALL
)
SELECT
    recognized_month, addon_type,
    net / 100 AS net_revenue_settled,
    sum(net) OVER (PARTITION BY addon_type, year(recognized_month) ORDER BY recognized_month) / 100
        AS year_to_date,
    (net - lag(net) OVER months) / nullif(abs(lag(net) OVER months), 0) AS month_growth,
    (net - lag(net, 12) OVER months) / nullif(abs(lag(net, 12) OVER months), 0) AS year_growth
FROM series
WINDOW months AS (PARTITION BY addon_type ORDER BY recognized_month)
