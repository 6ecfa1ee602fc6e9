-- The rows on which the charge mart before and after the change feeds disagree.
WITH pairs AS (
    SELECT
        coalesce(earlier.charge_id, later.charge_id) AS charge_id,
        coalesce(earlier.charged_at, later.charged_at) AS charged_at,
        CASE
            WHEN earlier.charge_id IS NULL THEN 'added'
            WHEN later.charge_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_kind,
        replace(to_json(earlier), ':-0.0,', ':0.0,')::JSON AS was,
        replace(to_json(later), ':-0.0,', ':0.0,')::JSON AS becomes,
        earlier.net_revenue AS net_revenue_before,
        later.net_revenue AS net_revenue_after
    FROM ${charge_pnl} AS earlier
    FULL JOIN ${incremental_charge_pnl} AS later
        ON earlier.charge_id = later.charge_id
        AND earlier.charged_at IS NOT DISTINCT FROM later.charged_at
),
compared AS (
    SELECT *, list_sort([
        field FOR field IN json_keys(was)
        IF field <> 'net_take_rate' AND (was ->> field) IS DISTINCT FROM (becomes ->> field)
    ]) AS differing
    FROM pairs
    WHERE was <> becomes
)
SELECT
    charge_id, charged_at, change_kind,
    if(change_kind = 'changed', array_to_string(differing, ','), NULL) AS changed_columns,
    net_revenue_before, net_revenue_after
FROM compared
