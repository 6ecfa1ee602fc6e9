-- The tests that the raw tables are held to.
SELECT table_name, column_name, unnest(tests) AS test FROM (
    VALUES
        ('raw_charges', 'charge_id', ['unique', 'not_null']),
        ('raw_charges', 'charge_amount', ['not_null']),
        ('raw_charges', 'charge_status', ['not_null', 'accepted_values']),
        ('raw_charges', 'created_at', ['not_null']),
        ('raw_activity', 'balance_transaction_id', ['unique', 'not_null']),
        ('raw_activity', 'event_at', ['not_null']),
        ('raw_activity', 'event_type', ['not_null', 'accepted_values']),
        ('raw_activity', 'flow_direction', ['accepted_values']),
        ('raw_journal_entries', 'journalentry_id', ['unique', 'not_null']),
        ('raw_journal_entries', 'dbtenant_id', ['not_null']),
        ('raw_journal_entries', 'addon_type', ['not_null', 'accepted_values'])
) AS declared (table_name, column_name, tests)
