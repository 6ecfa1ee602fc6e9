-- Each month's change in gross by kind of movement, from a full grid of tenants and months.
WITH revenue AS (
    FROM ${tenant_monthly_revenue} WHERE dbtenant_id IS NOT NULL AND charge_month IS NOT NULL
),
grid AS (
    SELECT dbtenant_id, unnest((
        SELECT generate_series(min(charge_month), max(charge_month), INTERVAL 1 MONTH) FROM revenue
    )) AS charge_month
    FROM (SELECT DISTINCT dbtenant_id FROM revenue)
),
compared AS (
    SELECT
        charge_month,
        greatest(round(100 * gross_charges), 0) AS gross,
        lag(gross, 1, 0) OVER months AS earlier,
        count(*) FILTER (gross > 0) OVER months AS months_active
    FROM grid
    LEFT JOIN revenue USING (dbtenant_id, charge_month)
    WINDOW months AS (PARTITION BY dbtenant_id ORDER BY charge_month)
)
SELECT
    charge_month,
    CASE
        WHEN gross = 0 THEN 'lost'
        WHEN months_active = 1 THEN 'new'
        WHEN earlier = 0 THEN 'returned'
        WHEN gross > earlier THEN 'expanded'
        WHEN gross < earlier THEN 'contracted'
        ELSE 'unchanged'
    END AS movement,
    count(*) AS tenant_count,
    sum(earlier) / 100 AS previous_gross,
    sum(gross) / 100 AS current_gross,
    sum(gross - earlier) / 100 AS gross_change
FROM compared
WHERE gross > 0 OR earlier > 0
GROUP BY ALL
