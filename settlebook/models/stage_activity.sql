-- Events with the derived flow direction and the three-valued conversion flag.
SELECT
    * EXCLUDE (loaded_at)
    REPLACE (if(event_subtype = 'charge', 'inflow', 'outflow') AS flow_direction),
    if(amount_original_currency IS NULL, currency <> 'USD', false) AS is_currency_conversion_failed
FROM raw_activity
