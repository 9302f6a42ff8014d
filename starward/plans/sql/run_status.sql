-- One status per run date and step; the row with the greatest log id decides.
SELECT CAST(logged_at AS DATE) AS run_date, action,
       CASE WHEN arg_max({'m': message}, log_id).m IN ('calendar loaded', 'clinics synced', 'doctors synced', 'shifts synced',
            'procedures synced', 'patients synced', 'doctor shifts synced', 'visits synced') THEN 1 ELSE -1 END AS status,
       max(log_id) AS log_id
FROM etl_log WHERE logged_at IS NOT NULL AND action IS NOT NULL
GROUP BY ALL
