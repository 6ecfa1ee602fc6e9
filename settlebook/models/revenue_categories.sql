-- The category under which each known event subtype is reported.
SELECT * FROM (
    VALUES
        ('charge', 'gross_charge'),
        ('processing_fee', 'processing_fee'),
        ('interchange', 'interchange_fee'),
        ('connect_transfer', 'connect_transfer'),
        ('dispute_fee', 'dispute_fee'),
        ('refund', 'refund'),
        ('reversal', 'reversal')
) AS categories (event_subtype, category)
