-- Each charge as its latest notice has it or, without any, as it was last loaded.
SELECT * EXCLUDE (change_id, changed_at), change_id AS last_change_id
FROM charge_changes
QUALIFY 1 = row_number() OVER (PARTITION BY charge_id ORDER BY changed_at DESC, change_id DESC)
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at) FROM ${latest_charges} ANTI JOIN charge_changes USING (charge_id)
