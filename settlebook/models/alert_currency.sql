-- The alerts on failed currency conversions.
FROM ${quality_alerts} WHERE alert_type = 'currency_conversion_failed'
