-- The last-loaded row of each balance transaction; ties go to the greatest row.
SELECT
    * EXCLUDE (loaded_at),
    min(loaded_at) OVER (PARTITION BY balance_transaction_id) AS first_loaded_at,
    loaded_at AS last_loaded_at
FROM raw_activity
QUALIFY 1 = row_number() OVER (
    PARTITION BY balance_transaction_id
    ORDER BY
        loaded_at DESC, charge_id DESC, event_at DESC, event_type DESC, event_subtype DESC,
        amount DESC, flow_direction DESC, currency DESC, amount_original_currency DESC
)
