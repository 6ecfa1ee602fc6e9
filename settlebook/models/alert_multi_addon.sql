-- The alerts on charges for several addons.
FROM ${quality_alerts} WHERE alert_type = 'multi_addon_charge'
