-- For charges without entries, the tenant that most other charges of their account belong to.
WITH charges AS (FROM ${distinct_charges}),
tallies AS (
    SELECT platform_customer_id, dbtenant_id, count(DISTINCT charge_id) AS votes
    FROM charges
    JOIN raw_journal_entries USING (charge_id)
    WHERE dbtenant_id IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY platform_customer_id) AS vote_share
    FROM tallies
    QUALIFY 1 = rank() OVER (PARTITION BY platform_customer_id ORDER BY votes DESC, dbtenant_id)
)
SELECT
    charge_id,
    platform_customer_id,
    winners.dbtenant_id AS suggested_dbtenant_id,
    coalesce(votes, 0) AS votes,
    vote_share
FROM charges
ANTI JOIN raw_journal_entries USING (charge_id)
LEFT JOIN winners USING (platform_customer_id)
