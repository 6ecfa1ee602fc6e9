-- Monthly revenue if refunded and disputed charges counted, and orphan captures were income.
WITH collected AS (
    SELECT * REPLACE ('succeeded' AS charge_status)
    FROM raw_charges
    WHERE charge_status IN ('succeeded', 'refunded', 'disputed')
),
-- A capture's amount only matters where it is an orphan, and is then subtracted.
as_costs AS (
    SELECT * REPLACE (if(event_subtype = 'charge', -amount, amount) AS amount) FROM raw_activity
)
FROM (
    WITH raw_charges AS (FROM collected), raw_activity AS (FROM as_costs)
    FROM ${revenue_monthly}
)
