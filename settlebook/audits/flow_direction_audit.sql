-- The stored against the derived direction of each kind of event, and the money at stake.
WITH kinds AS (
    SELECT
        event_type, event_subtype,
        flow_direction AS source_flow,
        if(event_subtype = 'charge', 'inflow', 'outflow') AS derived_flow,
        count(*) AS event_count,
        coalesce(sum(round(100 * amount)::BIGINT), 0) AS cents
    FROM raw_activity
    GROUP BY ALL
)
SELECT
    event_type, event_subtype, source_flow, derived_flow,
    source_flow IS DISTINCT FROM derived_flow AS is_mismatch,
    event_count,
    cents / 100 AS amount,
    (
        CASE source_flow WHEN 'inflow' THEN cents WHEN 'outflow' THEN -cents ELSE 0 END
        - if(derived_flow = 'inflow', cents, -cents)
    ) / 100 AS misstatement
FROM kinds
