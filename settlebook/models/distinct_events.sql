-- Events without their redeliveries, with the amount in cents.
SELECT DISTINCT * EXCLUDE (loaded_at), round(100 * amount) AS cents FROM raw_activity
