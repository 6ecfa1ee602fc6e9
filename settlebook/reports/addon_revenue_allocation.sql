-- Each addon's even share of a charge; leftover cents go to the first addons.
WITH addons AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY charge_id ORDER BY addon_type) AS place,
        count(*) OVER (PARTITION BY charge_id) AS parties
    FROM (SELECT DISTINCT charge_id, addon_type FROM raw_journal_entries)
    WHERE addon_type IS NOT NULL
),
shared AS (
    SELECT
        charge_id, charged_at, addon_type, is_settled,
        coalesce(parties, 1) AS addon_count,
        [
            if(place IS NULL, cents,
               sign(cents) * (abs(cents) // parties + (place <= abs(cents) % parties)::INTEGER))
            FOR cents IN [round(100 * gross_charge_amount), round(100 * net_revenue)]::BIGINT[]
        ] AS shares
    FROM ${charge_pnl}
    LEFT JOIN addons USING (charge_id)
)
SELECT * EXCLUDE (shares), shares[1] / 100 AS allocated_gross, shares[2] / 100 AS allocated_net
FROM shared
