-- The distinct tenants and addons of each charge id.
SELECT
    charge_id,
    coalesce(string_agg(DISTINCT dbtenant_id, ',' ORDER BY dbtenant_id), '') AS dbtenant_ids,
    coalesce(string_agg(DISTINCT addon_type, ',' ORDER BY addon_type), '') AS addon_types,
    count(*) AS journal_entry_count,
    count(DISTINCT addon_type) AS distinct_addon_type_count
FROM raw_journal_entries
GROUP BY ALL
