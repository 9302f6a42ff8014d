-- Entries, failures and last error text per step and month of the audit log.
WITH r AS (
  SELECT *, CAST(year(logged_at) * 100 + month(logged_at) AS INT) AS month_id,
         coalesce(message IN ('calendar loaded', 'clinics synced', 'doctors synced', 'shifts synced', 'procedures synced',
                              'patients synced', 'doctor shifts synced', 'visits synced'), false) = false AS failed
  FROM etl_log WHERE logged_at IS NOT NULL AND action IS NOT NULL
)
SELECT action, month_id, count(*) AS entries, count(*) FILTER (WHERE failed) AS failures,
       arg_max({'m': message}, log_id) FILTER (WHERE failed).m AS last_error
FROM r GROUP BY action, month_id
