SELECT DISTINCT * REPLACE (logged_at AT TIME ZONE 'UTC' AS logged_at, received_at AT TIME ZONE 'UTC' AS received_at)
FROM log_entries
