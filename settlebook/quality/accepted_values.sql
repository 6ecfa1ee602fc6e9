-- The values that each enumerated column may hold.
SELECT * FROM (
    VALUES
        ('charge_status', ['succeeded', 'failed', 'pending', 'refunded', 'disputed']),
        ('event_type', ['charge', 'fee', 'transfer', 'refund', 'dispute', 'reversal']),
        ('flow_direction', ['inflow', 'outflow']),
        ('addon_type', ['payments', 'screening'])
) AS lists (column_name, accepted)
