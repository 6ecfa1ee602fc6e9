-- The distinct accepted records of the activity feed.
SELECT DISTINCT * FROM ${load_activity_csv}
