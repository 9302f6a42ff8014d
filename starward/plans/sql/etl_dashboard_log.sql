-- The audit log as the dashboard lists it.
SELECT log_id, strftime(logged_at, '%A, %B %-d, %Y') AS etl_date, strftime(logged_at, '%H:%M') AS etl_time,
       action, substring(message, 1, 2000) AS message
FROM etl_log
