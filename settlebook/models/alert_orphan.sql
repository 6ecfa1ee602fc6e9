-- The alerts on events without a succeeded charge.
FROM ${quality_alerts} WHERE alert_type = 'orphan_activity'
