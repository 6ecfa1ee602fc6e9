-- Each tenant's even shares of its charges per month; leftover cents go to the first tenants.
WITH tenants AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY charge_id ORDER BY dbtenant_id) AS place,
        count(*) OVER (PARTITION BY charge_id) AS parties
    FROM (SELECT DISTINCT charge_id, dbtenant_id FROM raw_journal_entries)
    WHERE dbtenant_id IS NOT NULL
),
charges AS (
    SELECT charge_id, charge_month, [
        coalesce(round(100 * amount)::BIGINT, 0)
        FOR amount IN [
            gross_charge_amount,
            if(is_settled, net_revenue, 0),
            if(is_settled, 0, gross_charge_amount - expected_transfer_amount)
        ]
    ] AS amounts
    FROM ${charge_pnl}
),
shared AS (
    SELECT dbtenant_id, charge_month, parties, [
        if(place IS NULL, cents,
           sign(cents) * (abs(cents) // parties + (place <= abs(cents) % parties)::INTEGER))
        FOR cents IN amounts
    ] AS shares
    FROM charges
    LEFT JOIN tenants USING (charge_id)
)
SELECT
    dbtenant_id, charge_month,
    count(*) AS charge_count,
    count(*) FILTER (parties > 1) AS shared_charge_count,
    sum(shares[1]) / 100 AS gross_charges,
    sum(shares[2]) / 100 AS net_revenue_settled,
    sum(shares[3]) / 100 AS net_revenue_in_flight
FROM shared
GROUP BY ALL
