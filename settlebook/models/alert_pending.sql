-- The alerts on charges that await their transfer.
FROM ${quality_alerts} WHERE alert_type = 'pending_settlement'
