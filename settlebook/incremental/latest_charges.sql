-- The last-loaded row of each charge; ties go to the greatest row.
FROM raw_charges
QUALIFY 1 = row_number() OVER (
    PARTITION BY charge_id
    ORDER BY
        loaded_at DESC, platform_customer_id DESC, tenant_customer_id DESC, charge_amount DESC,
        charge_status DESC, created_at DESC, journalentry_id DESC, expected_transfer_amount DESC
)
